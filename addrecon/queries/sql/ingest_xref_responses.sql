-- The cross-reference rows in all lot answers.
-- uses: lot_features
SELECT * EXCLUDE (bad), coalesce(sppropid, propid) AS unique_id
FROM lot_features
WHERE NOT bad AND propid <> 0
