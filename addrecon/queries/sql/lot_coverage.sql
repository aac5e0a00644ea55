-- The register's current lot keys against the authority's.
-- uses: keyed_lots
SELECT ptlotsecpn,
       CASE WHEN x.pairs IS NULL THEN 'register_only'
            WHEN r.lots IS NULL THEN 'authority_only'
            ELSE 'both' END AS side,
       coalesce(r.lots, 0) AS register_lots, coalesce(x.pairs, 0) AS xref_rows, coalesce(x.ids, 0) AS propids
FROM (SELECT ptlotsecpn, count(*) AS lots FROM keyed_lots WHERE end_date IS NULL GROUP BY ALL) r
FULL JOIN (SELECT ptlotsecpn, count(*) AS pairs, count(DISTINCT nullif(propid, 0)) AS ids
           FROM (SELECT DISTINCT * FROM lot_xref WHERE ptlotsecpn <> '') GROUP BY ALL) x USING (ptlotsecpn)
