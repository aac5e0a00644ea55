-- Every rejected match with its reason, its candidate and its whole record.
-- uses: outcomes_per_run, select_candidates
SELECT outcome AS exception_reason, property_id, property_no, current_responsible_party,
       property_status, address_id, address, suburb_and_postcode, xref_propid, xref_sppropid,
       unique_id, a.*, property_id_count, unique_id_count
FROM outcomes_per_run
JOIN (SELECT DISTINCT property_id, property_no, property_status, address, suburb_and_postcode
      FROM select_candidates) USING (property_id)
JOIN authority_records a USING (objectid)
WHERE run = 'usual' AND outcome <> 'VALID'
