-- The principal records of the propids found for the candidates.
-- uses: lookup_lot_xref, authority_records
SELECT *, coalesce(sppropid, propid) AS unique_id
FROM authority_records
WHERE principaladdresstype = 1 AND propid IN (SELECT propid FROM lookup_lot_xref)
