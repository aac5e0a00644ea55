-- The nearest suburb for each name and postcode that fails to resolve. Accented letters are swapped
-- for single bytes, because DuckDB counts edits in bytes.
-- uses: authority_records, single_byte_letters
WITH known AS (
    SELECT suburb_id, upper(rtrim(name, ' ')) AS suburb_name, postcode
    FROM reg_suburb WHERE suburb_id > 0 AND rtrim(name, ' ') <> ''
), unresolved AS (
    SELECT *
    FROM (SELECT upper(suburbname) AS suburb_name, coalesce(postcode, 0) AS postcode, count(*) AS records
          FROM authority_records WHERE suburbname IS NOT NULL GROUP BY ALL)
    ANTI JOIN known USING (suburb_name, postcode)
), near AS (
    SELECT u.suburb_name, u.postcode, suburb_id, levenshtein(u.bytes, k.bytes)::INT AS distance,
           coalesce(u.postcode = k.postcode, false) AS same_postcode
    FROM (SELECT *, translate(suburb_name, wide, narrow) AS bytes FROM unresolved, single_byte_letters) u
    JOIN (SELECT *, translate(suburb_name, wide, narrow) AS bytes FROM known, single_byte_letters) k
      ON levenshtein(u.bytes, k.bytes) <= 2
)
SELECT suburb_name, postcode, records, suburb_id AS suggested_suburb_id, distance, same_postcode
FROM unresolved LEFT JOIN near USING (suburb_name, postcode)
QUALIFY row_number() OVER (
    PARTITION BY suburb_name, postcode ORDER BY distance, NOT same_postcode, suburb_id) = 1
