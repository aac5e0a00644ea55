-- A house number range, or a note, for each property with several records.
-- uses: match_addresses, authority_records
SELECT property_id, record_count,
       if(is_range, low, NULL) AS house_no_1, if(is_range, nullif(high, low), NULL) AS house_no_2,
       if(is_range, road, NULL) AS roadname, if(is_range, road_type, NULL) AS roadtype,
       if(is_range, NULL, '(Multiple Addresses)') AS location_descriptor
FROM (
    SELECT property_id, count(DISTINCT objectid) AS record_count,
           count(housenumberfirst) = count(*) AND count(roadname) = count(*) AND count(DISTINCT row(
               upper(roadname), upper(roadtype), upper(roadsuffix), upper(suburbname), postcode)) = 1 AS is_range,
           min(housenumberfirst) AS low, greatest(max(housenumberfirst), max(housenumbersecond)) AS high,
           max(upper(roadname)) AS road, max(upper(roadtype)) AS road_type
    FROM match_addresses JOIN authority_records USING (objectid)
    GROUP BY property_id)
WHERE record_count > 1
