-- Pairs of road names in a postcode whose bigrams have a Jaccard index of 0.7 or more.
-- uses: authority_records
WITH names AS (
    SELECT *, list_distinct([name[i:i + 1] FOR i IN range(1, length(name))]) AS bigrams
    FROM (SELECT postcode, upper(trim(roadname, ' ')) AS name, count(*) AS records
          FROM authority_records GROUP BY ALL)
    WHERE length(name) >= 2
)
SELECT postcode, a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.bigrams, b.bigrams)) / len(list_distinct(a.bigrams || b.bigrams)) AS similarity,
       a.records AS records_a, b.records AS records_b
FROM names a JOIN names b USING (postcode)
WHERE a.name < b.name AND similarity >= 0.7
