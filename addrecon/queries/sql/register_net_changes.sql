-- The addresses that differ from the extract's after a run and its resolutions, and in what.
-- uses: publish_resolved_exceptions
WITH written AS (
    SELECT * FROM publish_addresses SEMI JOIN address_updates USING (address_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (property_id, method) FROM publish_resolved_exceptions
), versions AS (
    SELECT side, address_id, nullif(COLUMNS(* EXCLUDE (side, address_id))::VARCHAR, '')
    FROM (SELECT 'old' AS side, * FROM reg_address SEMI JOIN written USING (address_id)
          UNION ALL BY NAME SELECT 'new' AS side, * FROM written)
), differing AS (
    SELECT address_id, field
    FROM versions UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (side, address_id))))
    GROUP BY ALL
    HAVING max(text) FILTER (side = 'old') IS DISTINCT FROM max(text) FILTER (side = 'new')
)
SELECT address_id, 'CHANGED' AS change, string_agg(field, ',' ORDER BY field) AS fields,
       s.version_no AS previous_version_no, w.version_no,
       s.suburb_id AS previous_suburb_id, w.suburb_id
FROM differing JOIN written w USING (address_id) JOIN reg_address s USING (address_id)
GROUP BY ALL
