-- The service's health per layer and hour once all responses have arrived.
-- uses: screened_responses
SELECT layer, date_trunc('hour', sent_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (attempt > 1) AS retries, count(*) - count(features) AS failures,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM screened_responses
GROUP BY ALL
