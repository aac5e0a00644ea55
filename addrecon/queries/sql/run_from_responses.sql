-- Every match and its outcome when the service's answers stand in for the snapshots.
-- uses: select_candidates, ingest_xref_responses, address_features
WITH answered_records AS (
    SELECT a.* FROM address_features a JOIN screened_responses USING (response_id)
    WHERE objectid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY sent_at DESC, response_id DESC, feature_no DESC) = 1
), doubtful AS (
    SELECT property_id FROM select_candidates JOIN lot_features USING (ptlotsecpn) WHERE bad
), asked AS (
    SELECT * FROM select_candidates JOIN ingest_xref_responses USING (ptlotsecpn)
), matches AS (
    SELECT DISTINCT property_id, current_responsible_party, x.propid AS xref_propid,
           x.sppropid AS xref_sppropid, objectid, address_id
    FROM asked x JOIN answered_records a ON coalesce(a.sppropid, a.propid) = x.unique_id
    WHERE principaladdresstype = 1 AND a.propid IN (SELECT propid FROM asked)
), listed AS (
    SELECT kind || upper(name) AS entry FROM reg_code WHERE name IS NOT NULL
)
SELECT matches.*,
       CASE WHEN count(*) OVER (PARTITION BY property_id) > 1 THEN 'AMBIGUOUS_MATCH'
            WHEN (SELECT coalesce(min(suburb_id), 0) FROM reg_suburb s
                  WHERE upper(rtrim(name, ' ')) = upper(suburbname)
                    AND s.postcode = coalesce(a.postcode, 0)) <= 0 THEN 'SUBURB_NOT_MATCHED'
            WHEN (roadtype IS NULL OR 'road_type' || upper(roadtype) IN (FROM listed))
             AND (secondroadtype IS NULL OR 'road_type' || upper(secondroadtype) IN (FROM listed))
             AND (unittype IS NULL OR unitnumber IS NOT NULL
                  AND (unittype = 'U' OR 'unit_type' || upper(unittype) IN (FROM listed)))
             AND (leveltype IS NULL OR levelnumber IS NOT NULL
                  AND 'level_type' || upper(leveltype) IN (FROM listed))
            THEN if(bad OR property_id IN (FROM doubtful), 'BAD_FEATURE', 'VALID')
            ELSE 'INVALID_TYPE' END AS outcome
FROM matches JOIN answered_records a USING (objectid)
