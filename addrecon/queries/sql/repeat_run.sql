-- The addresses that a run, or another a week later on its output, updates.
-- uses: publish_addresses
WITH asked AS (
    SELECT *
    FROM candidates_per_run JOIN lot_xref USING (ptlotsecpn)
    WHERE run = 'later' AND propid <> 0 AND address_id IN (
        SELECT address_id FROM publish_addresses
        WHERE concat(house_no_1, lot_no, road_1_name, location_descriptor) = '')
), matches AS (
    SELECT DISTINCT property_id, current_responsible_party, x.propid, x.sppropid, objectid, address_id
    FROM asked x
    JOIN authority_records a ON coalesce(a.sppropid, a.propid) = coalesce(x.sppropid, x.propid)
    WHERE principaladdresstype = 1 AND a.propid IN (SELECT propid FROM asked)
), second_run AS (
    SELECT address_id, count(*) AS updates,
           arg_max(concat(house_no_1, road_1_name, location_descriptor) = '', property_id) AS incomplete
    FROM (SELECT * FROM matches QUALIFY count(*) OVER (PARTITION BY property_id) = 1)
    JOIN standardise_authority_addresses USING (objectid)
    JOIN validate_address_types USING (objectid)
    JOIN resolve_suburbs USING (objectid)
    WHERE suburb_valid AND road_1_valid AND road_2_valid AND unit_valid AND level_valid
    GROUP BY ALL
), first_run AS (
    SELECT address_id, count(*) AS updates FROM address_updates GROUP BY ALL
)
SELECT address_id, coalesce(f.updates, 0) AS first_updates, coalesce(s.updates, 0) AS second_updates,
       coalesce(version_no, 0) + second_updates AS version_no,
       if(second_updates > 0, TIMESTAMP '2024-02-08', update_date) AS update_date,
       coalesce(s.incomplete, concat(house_no_1, road_1_name, location_descriptor) = '') AS still_incomplete
FROM first_run f FULL JOIN second_run s USING (address_id) JOIN publish_addresses USING (address_id)
