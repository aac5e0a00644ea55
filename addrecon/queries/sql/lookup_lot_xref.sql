-- The authority's ids for the candidates' lots.
-- uses: select_candidates
SELECT DISTINCT *, coalesce(sppropid, propid) AS unique_id
FROM lot_xref
WHERE propid <> 0 AND ptlotsecpn IN (SELECT ptlotsecpn FROM select_candidates)
