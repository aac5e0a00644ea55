-- The automatic, incomplete properties in the 90 days up to each day that has a new one.
-- uses: stored_addresses
WITH counted AS (
    SELECT create_date::DATE AS created, address_id
    FROM reg_property JOIN stored_addresses USING (address_id)
    WHERE create_date IS NOT NULL AND end_date IS NULL AND create_user = 'ADAPTER' AND incomplete
)
SELECT day, count(*) FILTER (created = day) AS new_properties, count(*) AS window_properties,
       count(DISTINCT address_id) AS window_addresses
FROM (SELECT DISTINCT created AS day FROM counted) JOIN counted ON created BETWEEN day - 89 AND day
GROUP BY day
