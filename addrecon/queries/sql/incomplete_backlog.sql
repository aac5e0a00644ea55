-- Suburbs ranked by their current properties with an incomplete address.
-- uses: stored_addresses
SELECT suburb_id, count(*) AS properties, count(*) FILTER (a.incomplete) AS incomplete,
       count(*) FILTER (a.incomplete) / count(*) AS incomplete_share,
       count(*) FILTER (a.incomplete AND create_date <= TIMESTAMP '2023-11-03') AS aged_out,
       min(create_date) FILTER (a.incomplete) AS oldest_incomplete,
       rank() OVER (ORDER BY count(*) FILTER (a.incomplete) DESC)::INT AS backlog_rank
FROM reg_property JOIN stored_addresses a USING (address_id) JOIN reg_suburb USING (suburb_id)
WHERE end_date IS NULL
GROUP BY suburb_id
