-- One address for each ambiguous property whose records never contradict one another.
-- uses: match_addresses, record_addresses
SELECT property_id, address_id, count(DISTINCT objectid) AS record_count,
       max(COLUMNS(a.* EXCLUDE (objectid)))
FROM match_addresses JOIN record_addresses a USING (objectid)
WHERE property_id_count > 1
  AND property_id IN (
      SELECT property_id
      FROM (SELECT property_id, count(DISTINCT COLUMNS(b.* EXCLUDE (objectid)))
            FROM match_addresses JOIN record_addresses b USING (objectid) GROUP BY property_id)
      WHERE COLUMNS(* EXCLUDE (property_id)) <= 1)
GROUP BY property_id, address_id
