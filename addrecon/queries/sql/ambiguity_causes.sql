-- Why each ambiguous property is ambiguous.
-- uses: match_addresses, record_addresses
SELECT property_id, count(*) AS match_rows, count(DISTINCT row(current_responsible_party)) AS parties,
       count(DISTINCT objectid) AS records, count(DISTINCT content) AS addresses,
       CASE WHEN addresses > 1 THEN 'DIFFERENT_ADDRESSES'
            WHEN records > 1 THEN 'DUPLICATE_RECORDS'
            WHEN parties > 1 THEN 'SEVERAL_PARTIES'
            ELSE 'SEVERAL_XREFS' END AS cause
FROM match_addresses
JOIN (SELECT objectid, row(*COLUMNS(* EXCLUDE (objectid))) AS content FROM record_addresses) USING (objectid)
WHERE property_id_count > 1
GROUP BY property_id
