-- The values that each valid property would write.
-- uses: classify_matches, standardise_authority_addresses
SELECT property_id, address_id, objectid, house_no_1_prefix, house_no_1, house_no_1_suffix,
       house_no_2_prefix, house_no_2, house_no_2_suffix, road_1_name, road_1_type, road_1_suffix,
       road_2_name, road_2_type, road_2_suffix, unit_type, unit_no_prefix, unit_no, unit_no_suffix,
       level_type, level_no_prefix, level_no, level_no_suffix, building_name, location_descriptor,
       suburb_id, address_type_id
FROM classify_matches
JOIN standardise_authority_addresses USING (objectid)
JOIN validate_address_types USING (objectid)
JOIN resolve_suburbs USING (objectid)
WHERE outcome = 'VALID'
