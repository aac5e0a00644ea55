-- Each authority record as the service last sent it.
-- uses: ingest_address_responses
SELECT a.* EXCLUDE (response_id, feature_no, unique_id)
FROM ingest_address_responses a JOIN screened_responses USING (response_id)
WHERE objectid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY sent_at DESC, response_id DESC, feature_no DESC) = 1
