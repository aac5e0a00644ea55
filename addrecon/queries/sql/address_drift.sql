-- Stored street addresses that differ from their one record.
-- uses: property_authority_links
WITH compared AS (
    SELECT property_id, address_id, objectid, house_no_1, housenumberfirst, unit_no, unitnumber,
           s.postcode AS stored_postcode, a.postcode,
           nullif(upper(trim(
               COLUMNS(['road_1_name', 'roadname', 'road_1_type', 'roadtype', 'name', 'suburbname']), ' ')), '')
    FROM property_authority_links
    JOIN authority_records a USING (objectid)
    JOIN reg_property USING (property_id)
    JOIN reg_address USING (address_id)
    LEFT JOIN reg_suburb s USING (suburb_id)
    WHERE records_of_property = 1
)
SELECT property_id, address_id, objectid,
       house_no_1 IS DISTINCT FROM housenumberfirst AS house_differs,
       road_1_name IS DISTINCT FROM roadname AS road_name_differs,
       road_1_type IS DISTINCT FROM roadtype AS road_type_differs,
       unit_no IS DISTINCT FROM unitnumber AS unit_differs,
       name IS DISTINCT FROM suburbname OR stored_postcode IS DISTINCT FROM postcode AS suburb_differs
FROM compared
WHERE (house_no_1 IS NOT NULL OR road_1_name IS NOT NULL)
  AND (house_differs OR road_name_differs OR road_type_differs OR unit_differs OR suburb_differs)
