-- Every responsibility with its nearest origin, by breadth-first search.
WITH RECURSIVE edges AS (
    SELECT DISTINCT from_responsibility_id AS parent, to_responsibility_id AS child
    FROM reg_change
    WHERE parent <> child
      AND parent IN (SELECT responsibility_id FROM reg_responsibility)
      AND child IN (SELECT responsibility_id FROM reg_responsibility)
), reach (id, origin, transfers) USING KEY (id) AS (
    SELECT responsibility_id, responsibility_id, 0
    FROM reg_responsibility WHERE responsibility_id NOT IN (SELECT child FROM edges)
    UNION ALL
    SELECT child, min(origin), min(transfers) + 1
    FROM reach JOIN edges ON parent = id
    WHERE child NOT IN (SELECT id FROM recurring.reach)
    GROUP BY child
)
SELECT r.responsibility_id, origin AS origin_responsibility_id, o.agency_id AS origin_agency_id, transfers
FROM reg_responsibility r
LEFT JOIN reach ON id = r.responsibility_id
LEFT JOIN reg_responsibility o ON o.responsibility_id = origin
