-- The step at which each unmatched lot was lost.
-- uses: unmatched_report
SELECT ptlotsecpn, count(DISTINCT property_id) AS properties,
       CASE WHEN count(x.ptlotsecpn) = 0 THEN 'NO_XREF'
            WHEN count(nullif(x.propid, 0)) = 0 THEN 'NO_PROPID'
            WHEN count(a.propid) = 0 THEN 'NO_RECORD'
            WHEN count(*) FILTER (principaladdresstype = 1) = 0 THEN 'NO_PRINCIPAL'
            ELSE 'UNIQUE_ID_MISS' END AS cause
FROM unmatched_report
LEFT JOIN lot_xref x USING (ptlotsecpn)
LEFT JOIN (SELECT DISTINCT propid, principaladdresstype FROM authority_address) a
  ON a.propid = nullif(x.propid, 0)
GROUP BY ptlotsecpn
