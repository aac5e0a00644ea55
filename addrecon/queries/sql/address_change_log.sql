-- Every value that a run fills, replaces or erases.
-- uses: publish_addresses
WITH versions AS (
    SELECT side, address_id,
           nullif(COLUMNS(* EXCLUDE (side, address_id, lot_no, update_date))::VARCHAR, ''),
           strftime(update_date, '%Y-%m-%d %H:%M:%S.%f') AS update_date
    FROM (SELECT 'old' AS side, * FROM reg_address UNION ALL SELECT 'new', * FROM publish_addresses)
)
SELECT address_id, column_name,
       max(text) FILTER (side = 'old') AS old_value, max(text) FILTER (side = 'new') AS new_value,
       CASE WHEN old_value IS NULL THEN 'FILLED'
            WHEN new_value IS NULL THEN 'ERASED'
            ELSE 'REPLACED' END AS change
FROM versions UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (side, address_id))))
GROUP BY address_id, column_name
HAVING old_value IS DISTINCT FROM new_value
