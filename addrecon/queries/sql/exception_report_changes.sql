-- How each property's exception differs between two reports.
-- uses: outcomes_per_run
SELECT property_id,
       max(outcome) FILTER (run = 'earlier') AS previous_reason,
       max(outcome) FILTER (run = 'usual') AS latest_reason,
       count(*) FILTER (run = 'earlier') AS previous_rows,
       count(*) FILTER (run = 'usual') AS latest_rows,
       CASE WHEN previous_rows = 0 THEN 'NEW'
            WHEN latest_rows = 0 THEN 'CLEARED'
            WHEN previous_reason <> latest_reason THEN 'CHANGED'
            ELSE 'OPEN' END AS status
FROM outcomes_per_run
WHERE run IN ('earlier', 'usual') AND outcome <> 'VALID'
GROUP BY property_id
