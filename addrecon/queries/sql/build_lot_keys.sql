-- Every lot's key and the number of current lots that have it.
-- uses: keyed_lots
SELECT lot_id, ptlotsecpn, end_date IS NULL AS is_current,
       count(*) FILTER (end_date IS NULL) OVER (PARTITION BY ptlotsecpn) AS current_lots_with_key
FROM keyed_lots
