-- Addresses with several updates, and whether those disagree.
-- uses: address_updates
WITH compared AS (
    SELECT *, arg_max(content, property_id) OVER (PARTITION BY address_id) AS winner
    FROM (SELECT address_id, property_id,
                 row(*COLUMNS(* EXCLUDE (address_id, property_id, objectid))) AS content
          FROM address_updates)
)
SELECT address_id, count(*) AS updates, max(property_id) AS winner_property_id,
       count(DISTINCT content) AS variants, count(*) FILTER (content IS DISTINCT FROM winner) AS overridden,
       (SELECT count(*) FROM reg_property WHERE address_id = compared.address_id) AS properties_at_address
FROM compared
GROUP BY address_id
HAVING count(*) > 1
