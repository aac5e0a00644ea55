-- Properties with a recent dealing and an incomplete address.
-- uses: dealings_per_run
SELECT DISTINCT property_id, current_responsible_party, ptlotsecpn, property_status, address_id
FROM dealings_per_run WHERE run = 'usual'
