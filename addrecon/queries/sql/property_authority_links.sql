-- The crosswalk from every current property to its principal records.
-- uses: current_property_lots, authority_records
SELECT property_id, objectid, count(DISTINCT ptlotsecpn) AS lot_keys,
       count(*) OVER (PARTITION BY property_id) AS records_of_property,
       count(*) OVER (PARTITION BY objectid) AS properties_of_record
FROM reg_property
JOIN current_property_lots USING (property_id)
JOIN lot_xref x USING (ptlotsecpn)
JOIN authority_records a ON a.propid = x.propid AND a.sppropid IS NOT DISTINCT FROM x.sppropid
WHERE end_date IS NULL AND x.propid <> 0 AND principaladdresstype = 1
GROUP BY property_id, objectid
