-- The register's addresses with empty text as null, and whether each is incomplete.
SELECT *, house_no_1 IS NULL AND coalesce(lot_no, road_1_name, location_descriptor) IS NULL AS incomplete
FROM (
    SELECT * REPLACE (
        nullif(lot_no, '') AS lot_no, nullif(house_no_1_prefix, '') AS house_no_1_prefix,
        nullif(house_no_1_suffix, '') AS house_no_1_suffix,
        nullif(house_no_2_prefix, '') AS house_no_2_prefix,
        nullif(house_no_2_suffix, '') AS house_no_2_suffix, nullif(road_1_name, '') AS road_1_name,
        nullif(road_1_type, '') AS road_1_type, nullif(road_1_suffix, '') AS road_1_suffix,
        nullif(road_2_name, '') AS road_2_name, nullif(road_2_type, '') AS road_2_type,
        nullif(road_2_suffix, '') AS road_2_suffix, nullif(unit_type, '') AS unit_type,
        nullif(unit_no_prefix, '') AS unit_no_prefix, nullif(unit_no_suffix, '') AS unit_no_suffix,
        nullif(level_type, '') AS level_type, nullif(level_no_prefix, '') AS level_no_prefix,
        nullif(level_no, '') AS level_no, nullif(level_no_suffix, '') AS level_no_suffix,
        nullif(building_name, '') AS building_name,
        nullif(location_descriptor, '') AS location_descriptor,
        nullif(update_user, '') AS update_user)
    FROM reg_address)
