-- The counts of a run.
-- uses: classify_matches, unmatched_report
SELECT '20240201_000000' AS run_id, *,
       total_addresses - updated - exception_addresses AS unmatched_residual,
       (SELECT count(DISTINCT address_id) FROM unmatched_report) AS unmatched_addresses
FROM (
    SELECT (SELECT count(DISTINCT address_id) FROM select_candidates) AS total_addresses,
           count(*) FILTER (outcome = 'VALID') AS updated,
           count(DISTINCT address_id) FILTER (outcome <> 'VALID') AS exception_addresses
    FROM classify_matches)
