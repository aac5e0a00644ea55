-- The matches of each run, with their counts.
-- uses: candidates_per_run, authority_records
WITH asked AS (
    SELECT * FROM candidates_per_run JOIN lot_xref USING (ptlotsecpn) WHERE propid <> 0
), answered AS (
    SELECT run, objectid, coalesce(sppropid, propid) AS unique_id
    FROM authority_records JOIN (SELECT DISTINCT run, propid FROM asked) USING (propid)
    WHERE principaladdresstype = 1
), matches AS (
    SELECT DISTINCT asked.run, property_id, current_responsible_party, propid AS xref_propid,
           sppropid AS xref_sppropid, objectid, address_id, unique_id
    FROM asked JOIN answered ON answered.run = asked.run AND unique_id = coalesce(sppropid, propid)
)
SELECT *, count(*) OVER (PARTITION BY run, property_id) AS property_id_count,
       count(*) OVER (PARTITION BY run, unique_id) AS unique_id_count
FROM matches
