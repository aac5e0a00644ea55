-- Every stored address and its suburb as display text.
-- uses: stored_addresses
SELECT address_id,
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
           if(road_1_name IS NULL, '', ', ') || location_descriptor), '') AS address,
       rtrim(nullif(name, ''), ' ') || concat(' ', postcode) AS suburb_and_postcode
FROM stored_addresses LEFT JOIN reg_suburb USING (suburb_id)
