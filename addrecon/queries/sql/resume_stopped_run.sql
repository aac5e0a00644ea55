-- Every address after one uninterrupted run, which a stopped and resumed run must equal.
-- uses: publish_addresses, unmatched_report
SELECT address_id, version_no, update_user, update_date,
       (SELECT count(*) FROM classify_matches
        WHERE address_id = a.address_id AND outcome <> 'VALID') AS exception_rows,
       (SELECT count(*) FROM unmatched_report WHERE address_id = a.address_id) AS unmatched_rows
FROM publish_addresses a
