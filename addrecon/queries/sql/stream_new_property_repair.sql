-- The repaired addresses once all properties have arrived.
-- uses: auto_created_candidates, property_authority_links, standardise_authority_addresses
-- uses: validate_address_types, resolve_suburbs
SELECT address_id, lot_no, house_no_1_prefix, house_no_1, house_no_1_suffix, house_no_2_prefix,
       house_no_2, house_no_2_suffix, road_1_name, road_1_type, road_1_suffix, road_2_name,
       road_2_type, road_2_suffix, unit_type, unit_no_prefix, unit_no, unit_no_suffix, level_type,
       level_no_prefix, level_no, level_no_suffix, building_name, location_descriptor, suburb_id,
       address_type_id,
       coalesce(version_no, 0) + count(*) OVER (PARTITION BY address_id) AS version_no,
       'PYTHON' AS update_user, TIMESTAMP '2024-02-01' AS update_date
FROM (SELECT property_id, address_id FROM auto_created_candidates
      GROUP BY ALL HAVING count(DISTINCT row(current_responsible_party)) = 1)
JOIN (SELECT address_id, lot_no, version_no FROM reg_address) USING (address_id)
JOIN property_authority_links USING (property_id)
JOIN standardise_authority_addresses USING (objectid)
JOIN validate_address_types USING (objectid)
JOIN resolve_suburbs USING (objectid)
WHERE records_of_property = 1
  AND suburb_valid AND road_1_valid AND road_2_valid AND unit_valid AND level_valid
QUALIFY property_id = max(property_id) OVER (PARTITION BY address_id)
