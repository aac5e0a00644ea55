-- Every property with an incomplete address in an existing suburb, once per current link.
-- uses: stored_addresses, address_labels, current_property_lots
SELECT property_id, nullif(property_no, '') AS property_no,
       if(end_date IS NULL, 'CURRENT', 'EXPIRED') AS property_status,
       address_id, address, suburb_and_postcode, ptlotsecpn
FROM reg_property
JOIN stored_addresses USING (address_id)
JOIN reg_suburb USING (suburb_id)
JOIN address_labels USING (address_id)
JOIN current_property_lots USING (property_id)
WHERE incomplete
