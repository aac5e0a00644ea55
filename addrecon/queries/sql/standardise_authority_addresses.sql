-- Every authority record in the register's columns and spelling.
-- uses: authority_records
SELECT objectid, housenumberfirstprefix AS house_no_1_prefix, housenumberfirst AS house_no_1,
       housenumberfirstsuffix AS house_no_1_suffix, housenumbersecondprefix AS house_no_2_prefix,
       housenumbersecond AS house_no_2, housenumbersecondsuffix AS house_no_2_suffix,
       titled[1] AS road_1_name, titled[2] AS road_1_suffix, titled[3] AS road_2_name,
       titled[4] AS road_2_suffix, unitnumberprefix AS unit_no_prefix, unitnumber AS unit_no,
       unitnumbersuffix AS unit_no_suffix, levelnumberprefix AS level_no_prefix,
       levelnumber AS level_no, levelnumbersuffix AS level_no_suffix, titled[5] AS building_name,
       titled[6] AS location_descriptor,
       if(roadname IS NULL, 6, 3) AS address_type_id
FROM (
    SELECT *, list_transform(
        [roadname, roadsuffix, secondroadname, secondroadsuffix, buildingname, locationdescription],
        lambda name: array_to_string(list_transform(
            regexp_extract_all(name, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), '')
        ) AS titled
    FROM authority_records)
