-- Every property with the cluster of those that it shares lots or addresses with.
-- uses: current_property_lots
WITH RECURSIVE hubs AS (
    SELECT property_id, min(property_id) OVER (PARTITION BY address_id) AS hub
    FROM reg_property WHERE address_id IS NOT NULL
    UNION
    SELECT property_id, min(property_id) OVER (PARTITION BY lot_id)
    FROM reg_property JOIN current_property_lots USING (property_id)
), ties AS (
    SELECT property_id AS a, hub AS b FROM hubs UNION SELECT hub, property_id FROM hubs
), reach AS (
    SELECT property_id, property_id AS label FROM reg_property
    UNION
    SELECT b, label FROM reach JOIN ties ON a = property_id WHERE label < b
)
SELECT property_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT address_id) OVER (PARTITION BY cluster_id) AS cluster_addresses
FROM (SELECT property_id, min(label) AS cluster_id FROM reach GROUP BY ALL)
JOIN reg_property USING (property_id)
