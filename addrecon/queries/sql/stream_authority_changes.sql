-- Each record's sightings and changes of street address once all answers have arrived.
-- uses: ingest_address_responses
WITH seen AS (
    SELECT objectid, sent_at, housenumberfirst, roadname, roadtype, row_number() OVER in_order AS n,
           row(housenumberfirst, roadname, roadtype)
               IS DISTINCT FROM lag(row(housenumberfirst, roadname, roadtype)) OVER in_order AS differs
    FROM ingest_address_responses JOIN screened_responses USING (response_id)
    WHERE objectid IS NOT NULL
    WINDOW in_order AS (PARTITION BY objectid ORDER BY sent_at, response_id, feature_no)
)
SELECT objectid, count(*) AS sightings, min(sent_at) AS first_seen_at, max(sent_at) AS last_seen_at,
       last(housenumberfirst ORDER BY n) AS housenumberfirst, last(roadname ORDER BY n) AS roadname,
       last(roadtype ORDER BY n) AS roadtype, count(*) FILTER (n > 1 AND differs) AS changes
FROM seen
GROUP BY objectid
