-- The spells of failures once all responses have arrived.
-- uses: screened_responses
WITH marked AS (
    SELECT layer, sent_at, request_id,
           sent_at > lag(sent_at) OVER (PARTITION BY layer ORDER BY sent_at) + INTERVAL 10 MINUTES AS starts
    FROM screened_responses WHERE features IS NULL
)
SELECT layer, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failures,
       count(DISTINCT request_id) AS requests
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY layer ORDER BY sent_at) AS spell FROM marked)
GROUP BY layer, spell
