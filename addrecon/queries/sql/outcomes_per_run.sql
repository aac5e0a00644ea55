-- The matches of each run with their outcomes.
-- uses: matches_per_run, validate_address_types, resolve_suburbs
SELECT m.*,
       CASE WHEN property_id_count <> 1 THEN 'AMBIGUOUS_MATCH'
            WHEN NOT suburb_valid THEN 'SUBURB_NOT_MATCHED'
            WHEN NOT (road_1_valid AND road_2_valid AND unit_valid AND level_valid) THEN 'INVALID_TYPE'
            ELSE 'VALID' END AS outcome
FROM matches_per_run m
JOIN validate_address_types USING (objectid)
JOIN resolve_suburbs USING (objectid)
