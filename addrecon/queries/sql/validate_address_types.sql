-- Every authority record's types in the register's spelling, and whether each is valid.
-- uses: authority_records
WITH listed AS (
    SELECT kind, upper(name) AS folded, max(name) AS name FROM reg_code GROUP BY ALL
)
SELECT objectid,
       r1.name AS road_1_type, roadtype IS NULL OR r1.name IS NOT NULL AS road_1_valid,
       r2.name AS road_2_type, secondroadtype IS NULL OR r2.name IS NOT NULL AS road_2_valid,
       CASE WHEN unitnumber IS NULL THEN NULL
            WHEN u.name IS NOT NULL THEN u.name
            WHEN unittype IS NULL OR unittype = 'U' THEN 'Unit' END AS unit_type,
       CASE WHEN unittype IS NULL THEN true
            WHEN unitnumber IS NULL THEN false
            ELSE u.name IS NOT NULL OR unittype = 'U' END AS unit_valid,
       CASE WHEN levelnumber IS NULL THEN NULL
            WHEN leveltype IS NULL THEN 'Level'
            ELSE l.name END AS level_type,
       CASE WHEN leveltype IS NULL THEN true
            WHEN levelnumber IS NULL THEN false
            ELSE l.name IS NOT NULL END AS level_valid
FROM authority_records
LEFT JOIN listed r1 ON r1.kind = 'road_type' AND r1.folded = upper(roadtype)
LEFT JOIN listed r2 ON r2.kind = 'road_type' AND r2.folded = upper(secondroadtype)
LEFT JOIN listed u ON u.kind = 'unit_type' AND u.folded = upper(unittype)
LEFT JOIN listed l ON l.kind = 'level_type' AND l.folded = upper(leveltype)
