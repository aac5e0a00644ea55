-- The register's suburb for every authority record, or 0.
-- uses: authority_records
SELECT objectid, coalesce(min(s.suburb_id), 0) AS suburb_id,
       coalesce(min(s.suburb_id), 0) > 0 AS suburb_valid
FROM authority_records a
LEFT JOIN reg_suburb s
  ON upper(rtrim(s.name, ' ')) = upper(a.suburbname) AND s.postcode = coalesce(a.postcode, 0)
GROUP BY objectid
