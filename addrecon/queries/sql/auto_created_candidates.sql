-- New, automatically created properties with an incomplete address.
-- uses: auto_created_per_run
SELECT property_id, current_responsible_party, ptlotsecpn, property_status, address_id
FROM auto_created_per_run WHERE run = 'usual'
