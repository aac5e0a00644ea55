-- What a whole run does with each candidate address.
-- uses: publish_addresses, unmatched_report
WITH published AS (
    SELECT address_id, version_no, suburb_id,
           nullif(COLUMNS(* EXCLUDE (address_id, version_no, suburb_id))::VARCHAR, '')
    FROM publish_addresses
)
SELECT address_id, candidate_rows,
       (SELECT count(*) FROM address_updates WHERE address_id = c.address_id) AS updates,
       (SELECT count(*) FROM classify_matches
        WHERE address_id = c.address_id AND outcome <> 'VALID') AS exception_rows,
       (SELECT count(*) FROM unmatched_report WHERE address_id = c.address_id) AS unmatched_rows,
       version_no, suburb_id,
       nullif(concat(
           building_name || ',',
           level_type || concat(level_no_prefix, ' ', level_no, ' ', level_no_suffix, ','),
           unit_type || concat(unit_no_prefix, ' ', unit_no, ' ' || unit_no_suffix, '/'),
           'Lot ' || lot_no || ', ',
           house_no_1_prefix || ' ', house_no_1, house_no_1_suffix,
           if(house_no_2 IS NULL, '', '-'),
           house_no_2_prefix || ' ', house_no_2, house_no_2_suffix || ' ',
           if(house_no_1 IS NULL, '', ' '),
           road_1_name || ' ',
           road_1_type || concat(' ' || road_1_suffix),
           ' / ' || road_2_name || concat(' ', road_2_type, ' ' || road_2_suffix),
           if(road_1_name IS NULL, '', ', ') || location_descriptor), '') AS address
FROM (SELECT address_id, count(*) AS candidate_rows FROM select_candidates GROUP BY ALL) c
JOIN published USING (address_id)
