-- The characters outside ASCII in upper-case road and suburb names, and a lower-case ASCII letter
-- to stand for each.
SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'abcdefghijklmnopqrstuvwxyz' AS narrow
FROM (
    SELECT unnest(regexp_extract_all(upper(name), '[^[:ascii:]]')) AS letter
    FROM (SELECT name FROM reg_suburb
          UNION SELECT road_1_name FROM reg_address
          UNION SELECT unnest([roadname, suburbname]) FROM authority_address))
