-- The distinct candidate rows that each qualifying event produces in each run.
-- uses: runs, incomplete_property_lots
SELECT DISTINCT run, e.responsibility_change_event_id, e.create_date, p.*,
       coalesce(nullif(agency.name, ''), 'Private Party') AS current_responsible_party
FROM runs
JOIN reg_change_event e ON window_start IS NULL OR e.create_date > window_start
JOIN reg_change c USING (responsibility_change_event_id)
JOIN reg_responsibility taker ON taker.responsibility_id = c.to_responsibility_id
JOIN incomplete_property_lots p ON p.property_id = taker.property_id
LEFT JOIN reg_code agency ON agency.kind = 'agency' AND agency.code_id = taker.agency_id
WHERE e.create_date > TIMESTAMP '2011-06-01'
  AND e.dealing_no <> ''
  AND coalesce(e.settlement_date > TIMESTAMP '2011-06-01' AND e.settlement_date < as_of, true)
  AND e.responsibility_change_type_id IN (SELECT code_id FROM reg_code WHERE kind = 'change_type')
  AND c.from_responsibility_id IN (SELECT responsibility_id FROM reg_responsibility)
