-- The addresses that merges, ranges and notes settle after a run.
-- uses: publish_addresses, merge_compatible_matches, propose_number_ranges
WITH undecided AS (
    SELECT property_id, address_id, min(objectid) AS objectid
    FROM classify_matches ANTI JOIN address_updates USING (address_id)
    WHERE outcome = 'AMBIGUOUS_MATCH' GROUP BY ALL
), proposed AS (
    SELECT *, 'MERGED' AS method FROM merge_compatible_matches SEMI JOIN undecided USING (property_id)
    UNION ALL BY NAME
    SELECT property_id, address_id, 'RANGE' AS method, house_no_1 AS housenumberfirst,
           house_no_2 AS housenumbersecond, r.roadname, r.roadtype, roadsuffix, suburbname, postcode
    FROM propose_number_ranges r JOIN undecided USING (property_id) JOIN authority_records USING (objectid)
    WHERE house_no_1 IS NOT NULL AND property_id NOT IN (SELECT property_id FROM merge_compatible_matches)
), titled AS (
    SELECT * EXCLUDE (roadname, roadsuffix, secondroadname, secondroadsuffix, buildingname, locationdescription),
           nullif(array_to_string(list_transform(
               regexp_extract_all(COLUMNS('road(name|suffix)$|^buildingname|^locationdescription'), '\pL+|\PL+'),
               lambda run: upper(run[1]) || lower(run[2:])), ''), '')
    FROM proposed
), spellings AS (
    SELECT map(list(entry), list(name)) AS listed
    FROM (SELECT kind || upper(name) AS entry, max(name) AS name FROM reg_code WHERE name <> '' GROUP BY 1)
), standardised AS (
    SELECT property_id, address_id, method, housenumberfirstprefix AS house_no_1_prefix,
           housenumberfirst AS house_no_1, housenumberfirstsuffix AS house_no_1_suffix,
           housenumbersecondprefix AS house_no_2_prefix, housenumbersecond AS house_no_2,
           housenumbersecondsuffix AS house_no_2_suffix, roadname AS road_1_name,
           listed['road_type' || upper(roadtype)] AS road_1_type, roadsuffix AS road_1_suffix,
           secondroadname AS road_2_name, listed['road_type' || upper(secondroadtype)] AS road_2_type,
           secondroadsuffix AS road_2_suffix,
           CASE WHEN unitnumber IS NULL THEN NULL WHEN unittype IS NULL THEN 'Unit'
                ELSE coalesce(listed['unit_type' || upper(unittype)], if(unittype = 'U', 'Unit', NULL)) END AS unit_type,
           unitnumberprefix AS unit_no_prefix, unitnumber AS unit_no, unitnumbersuffix AS unit_no_suffix,
           CASE WHEN levelnumber IS NULL THEN NULL WHEN leveltype IS NULL THEN 'Level'
                ELSE listed['level_type' || upper(leveltype)] END AS level_type,
           levelnumberprefix AS level_no_prefix, levelnumber AS level_no, levelnumbersuffix AS level_no_suffix,
           buildingname AS building_name, locationdescription AS location_descriptor,
           (SELECT min(s.suburb_id) FROM reg_suburb s
            WHERE upper(rtrim(name, ' ')) = upper(suburbname) AND s.postcode = coalesce(t.postcode, 0)) AS found_suburb,
           if(roadname IS NULL, 6, 3) AS address_type_id,
           list_count([roadtype, secondroadtype]) = list_count([road_1_type, road_2_type])
               AND (unittype IS NULL OR unit_type IS NOT NULL)
               AND (leveltype IS NULL OR level_type IS NOT NULL) AS types_valid
    FROM titled t, spellings
), resolutions AS (
    SELECT * EXCLUDE (types_valid) RENAME (found_suburb AS suburb_id)
    FROM standardised WHERE types_valid AND found_suburb > 0
    UNION ALL BY NAME
    SELECT * EXCLUDE (objectid, lot_no, version_no, update_user, update_date)
             REPLACE ('(Multiple Addresses)' AS location_descriptor), 'NOTE' AS method
    FROM undecided JOIN reg_address USING (address_id) ANTI JOIN proposed USING (property_id)
)
SELECT address_id, property_id, method, lot_no, r.* EXCLUDE (property_id, address_id, method),
       coalesce(version_no, 0) + count(*) OVER (PARTITION BY address_id) AS version_no,
       'PYTHON' AS update_user, TIMESTAMP '2024-02-01' AS update_date
FROM resolutions r JOIN publish_addresses USING (address_id)
QUALIFY property_id = max(property_id) OVER (PARTITION BY address_id)
