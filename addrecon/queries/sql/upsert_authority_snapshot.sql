-- The address snapshot with the newest answers merged in.
-- uses: authority_records, answered_records
SELECT *, 'KEPT' AS action FROM authority_records ANTI JOIN answered_records USING (objectid)
UNION ALL
SELECT *, 'UNCHANGED' FROM (FROM answered_records INTERSECT FROM authority_records)
UNION ALL
SELECT *, if(objectid IN (SELECT objectid FROM authority_records), 'UPDATED', 'INSERTED')
FROM (FROM answered_records EXCEPT FROM authority_records)
