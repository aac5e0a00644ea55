-- The authority's types that the register's lists lack, ranked within their kind.
-- uses: authority_records
SELECT kind, upper(given) AS type_value, count(DISTINCT objectid) AS records,
       count(DISTINCT propid) AS propids,
       row_number() OVER (PARTITION BY kind ORDER BY records DESC, upper(given))::INT AS kind_rank
FROM (SELECT objectid, propid,
             unnest(['road_type', 'road_type', 'unit_type', 'level_type']) AS kind,
             unnest([roadtype, secondroadtype, nullif(unittype, 'U'), leveltype]) AS given
      FROM authority_records WHERE principaladdresstype = 1) typed
WHERE given IS NOT NULL
  AND NOT EXISTS (FROM reg_code c WHERE c.kind = typed.kind AND upper(c.name) = upper(given))
GROUP BY kind, upper(given)
