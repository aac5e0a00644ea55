-- Each stored street address with the closest record at its suburb and number.
-- uses: authority_records, single_byte_letters
WITH stored AS (
    SELECT *, translate(upper(trim(road_1_name, ' ')), wide, narrow) AS road
    FROM reg_address, single_byte_letters
    WHERE house_no_1 IS NOT NULL AND trim(road_1_name, ' ') <> ''
), fits AS (
    SELECT address_id, objectid,
           levenshtein(road, translate(upper(trim(roadname, ' ')), wide, narrow))::INT AS distance
    FROM stored
    JOIN reg_suburb s USING (suburb_id)
    JOIN authority_records a
      ON upper(trim(suburbname, ' ')) = nullif(upper(trim(name, ' ')), '') AND a.postcode = s.postcode
     AND housenumberfirst = house_no_1 AND unitnumber IS NOT DISTINCT FROM unit_no
    WHERE principaladdresstype = 1 AND trim(roadname, ' ') <> '' AND distance <= 2
)
SELECT address_id, objectid, distance, count(objectid) OVER (PARTITION BY address_id) AS fitting_records
FROM stored LEFT JOIN fits USING (address_id)
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY distance, objectid) = 1
