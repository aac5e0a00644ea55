-- How each request ended.
-- uses: screened_responses
SELECT request_id, layer, count(*) AS attempts, count(*) - count(features) AS failures,
       first(response_id ORDER BY attempt, response_id) FILTER (features IS NOT NULL) AS accepted_response_id,
       CASE WHEN failures < attempts THEN 'ANSWERED'
            WHEN attempts >= 10 THEN 'EXHAUSTED'
            ELSE 'PENDING' END AS outcome,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM screened_responses
GROUP BY request_id, layer
