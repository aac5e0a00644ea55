-- Candidates against matches per address.
-- uses: select_candidates, match_addresses
SELECT address_id,
       CASE WHEN m.n IS NULL THEN 'left_only' WHEN c.n IS NULL THEN 'right_only' ELSE 'both' END AS side,
       coalesce(c.n, 0) AS candidate_rows, coalesce(m.n, 0) AS match_rows,
       if(side = 'both', c.unmatched, 0) AS hidden_properties
FROM (SELECT address_id, count(*) AS n,
             count(DISTINCT property_id)
                 FILTER (property_id NOT IN (SELECT property_id FROM match_addresses)) AS unmatched
      FROM select_candidates GROUP BY address_id) c
FULL JOIN (SELECT address_id, count(*) AS n FROM match_addresses GROUP BY ALL) m USING (address_id)
