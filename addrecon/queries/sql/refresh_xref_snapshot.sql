-- The cross-reference with each looked-up lot replaced by its latest complete answer.
-- uses: ingest_xref_responses
WITH sources AS (
    SELECT ptlotsecpn, response_id
    FROM (SELECT response_id, sent_at,
                 replace(unnest(regexp_extract_all(where_clause, $$'((?:[^']|'')*)'$$, 1)), $$''$$, $$'$$) AS ptlotsecpn
          FROM screened_responses
          WHERE layer = 'lot' AND verdict IN ('OK', 'EMPTY')
            AND response_id NOT IN (SELECT response_id FROM lot_features WHERE bad))
    QUALIFY row_number() OVER (PARTITION BY ptlotsecpn ORDER BY sent_at DESC, response_id DESC) = 1
)
SELECT DISTINCT *
FROM (SELECT ptlotsecpn, propid, sppropid, response_id AS source_response_id
      FROM ingest_xref_responses JOIN sources USING (ptlotsecpn, response_id)
      UNION ALL
      SELECT *, NULL FROM lot_xref ANTI JOIN sources USING (ptlotsecpn))
WHERE ptlotsecpn <> '' AND propid <> 0
