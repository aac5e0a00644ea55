-- The candidate rows of automatically created properties in each run.
-- uses: runs, incomplete_property_lots
SELECT run, p.*, nullif(agency.name, '') AS current_responsible_party
FROM runs
JOIN reg_property created ON window_start IS NULL OR created.create_date > window_start
JOIN incomplete_property_lots p ON p.property_id = created.property_id
JOIN reg_responsibility holder ON holder.property_id = p.property_id
LEFT JOIN reg_code agency ON agency.kind = 'agency' AND agency.code_id = holder.agency_id
WHERE created.end_date IS NULL AND created.create_user = 'ADAPTER' AND holder.end_date IS NULL
