-- Each propid of a lot answer with its first follow-up once all responses have arrived.
-- uses: ingest_xref_responses
WITH answers AS (
    SELECT DISTINCT response_id, propid, sent_at
    FROM ingest_xref_responses JOIN screened_responses USING (response_id)
), followups AS (
    SELECT response_id, sent_at,
           try_cast(unnest(string_split(regexp_extract(where_clause, '\((.*?)\)', 1), ',')) AS BIGINT) AS propid
    FROM screened_responses WHERE layer = 'address' AND features IS NOT NULL
)
SELECT a.*, f.response_id AS followup_response_id, f.sent_at AS followup_at
FROM answers a
LEFT JOIN followups f ON f.propid = a.propid AND f.sent_at BETWEEN a.sent_at AND a.sent_at + INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY a.response_id, a.propid ORDER BY f.sent_at, f.response_id) = 1
