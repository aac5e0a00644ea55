-- The candidates of each run.
-- uses: dealings_per_run, auto_created_per_run
SELECT DISTINCT run, property_id, property_no, current_responsible_party, property_status,
                address_id, address, suburb_and_postcode, ptlotsecpn
FROM dealings_per_run
UNION ALL BY NAME
SELECT * FROM auto_created_per_run
