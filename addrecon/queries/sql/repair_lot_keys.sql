-- Current lots whose key misses the cross-reference until both are cleaned.
-- uses: keyed_lots
WITH known AS (
    SELECT *, regexp_replace(replace(upper(ptlotsecpn), ' ', ''), '(^|/)0+([0-9])', '\1\2', 'g') AS clean
    FROM lot_xref WHERE ptlotsecpn IS NOT NULL AND propid <> 0
)
SELECT lot_id, lot.ptlotsecpn, min(known.ptlotsecpn) AS repaired_key, count(DISTINCT propid) AS propids
FROM keyed_lots lot
JOIN known ON clean = regexp_replace(replace(upper(lot.ptlotsecpn), ' ', ''), '(^|/)0+([0-9])', '\1\2', 'g')
WHERE end_date IS NULL AND lot.ptlotsecpn NOT IN (SELECT ptlotsecpn FROM known)
GROUP BY ALL
