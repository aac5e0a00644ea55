-- A run's results by party and outcome, with subtotals.
-- uses: select_candidates, classify_matches
SELECT CASE WHEN grouping(holder) = 0 THEN if(grouping(result) = 0, 'party_outcome', 'party')
            ELSE if(grouping(result) = 0, 'outcome', 'total') END AS level,
       coalesce(holder, '*') AS party, coalesce(result, '*') AS outcome,
       count(DISTINCT property_id) AS properties, count(DISTINCT address_id) AS addresses,
       count(DISTINCT ptlotsecpn) AS lot_keys
FROM (SELECT property_id, address_id, ptlotsecpn, coalesce(outcome, 'UNMATCHED') AS result,
             coalesce(current_responsible_party, 'Private Party') AS holder
      FROM select_candidates
      LEFT JOIN (SELECT DISTINCT property_id, outcome FROM classify_matches) USING (property_id))
GROUP BY CUBE (holder, result)
HAVING count(*) > 0
