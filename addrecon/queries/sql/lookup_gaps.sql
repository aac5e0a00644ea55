-- The candidates' lot keys and propids that have no complete answer.
-- uses: select_candidates, ingest_xref_responses, ingest_address_responses
WITH wanted AS (
    SELECT 'lot' AS layer, ptlotsecpn AS lookup_key FROM select_candidates
    UNION
    SELECT 'address', propid::VARCHAR
    FROM ingest_xref_responses SEMI JOIN select_candidates USING (ptlotsecpn)
), good AS (
    SELECT response_id FROM lot_features WHERE NOT bad
    UNION ALL
    SELECT response_id FROM ingest_address_responses
), asked AS (
    SELECT DISTINCT layer, response_id, sent_at, features IS NOT NULL AS usable,
           verdict IN ('OK', 'EMPTY') AND len(features) = (
               SELECT count(*) FROM good WHERE good.response_id = r.response_id) AS complete,
           replace(unnest(if(
               layer = 'lot',
               regexp_extract_all(where_clause, $$'((?:[^']|'')*)'$$, 1),
               string_split(regexp_extract(where_clause, '\((.*?)\)', 1), ',')
           )), $$''$$, $$'$$) AS lookup_key
    FROM screened_responses r
)
SELECT layer, lookup_key,
       CASE WHEN count(response_id) = 0 THEN 'NEVER_ASKED'
            WHEN bool_or(usable) THEN 'PARTIAL'
            ELSE 'UNANSWERED' END AS gap,
       count(response_id) AS responses, max(sent_at) AS last_sent_at
FROM wanted LEFT JOIN asked USING (layer, lookup_key)
GROUP BY layer, lookup_key
HAVING count(*) FILTER (complete) = 0
