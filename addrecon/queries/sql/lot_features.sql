-- The features of the lot layer, typed, and whether each holds an unreadable id.
-- uses: response_features
SELECT response_id, feature_no, nullif(attributes ->> 'ptlotsecpn', '') AS ptlotsecpn,
       try_cast(regexp_extract(attributes ->> 'propid', '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT) AS propid,
       try_cast(regexp_extract(attributes ->> 'sppropid', '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT) AS sppropid,
       coalesce(((attributes ->> 'propid') <> '' AND propid IS NULL)
                OR ((attributes ->> 'sppropid') <> '' AND sppropid IS NULL), false) AS bad
FROM response_features
WHERE layer = 'lot'
