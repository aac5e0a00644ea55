-- The candidate rows whose address has no match.
-- uses: select_candidates, match_addresses
SELECT * FROM select_candidates ANTI JOIN match_addresses USING (address_id)
