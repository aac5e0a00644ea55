-- Principal records that repeat another's address under the same ids.
-- uses: record_addresses
WITH folded AS (
    SELECT objectid, nullif(upper(trim(COLUMNS(* EXCLUDE (objectid))::VARCHAR, ' ')), '') FROM record_addresses
)
SELECT objectid, min(objectid) OVER copies AS survivor_objectid, count(*) OVER copies AS group_size
FROM authority_records
JOIN (SELECT objectid, row(*COLUMNS(* EXCLUDE (objectid))) AS content FROM folded) USING (objectid)
WHERE principaladdresstype = 1 AND propid <> 0
WINDOW copies AS (PARTITION BY propid, sppropid, content)
QUALIFY group_size > 1
