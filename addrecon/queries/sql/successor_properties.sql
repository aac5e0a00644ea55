-- Every expired property with the current ones that it reaches, by breadth-first search.
WITH RECURSIVE expired AS (
    SELECT property_id FROM reg_property WHERE end_date IS NOT NULL
), edges AS (
    SELECT DISTINCT a.property_id AS giver, b.property_id AS taker
    FROM reg_property_lot a JOIN reg_property_lot b USING (lot_id)
    WHERE a.end_date IS NOT NULL AND (b.end_date IS NULL OR b.end_date > a.end_date)
      AND giver IN (FROM expired) AND taker IN (SELECT property_id FROM reg_property)
), reach (property_id, reached, handovers) USING KEY (property_id, reached) AS (
    SELECT property_id, property_id, 0 FROM expired
    UNION ALL
    SELECT DISTINCT property_id, taker, handovers + 1
    FROM reach r JOIN edges ON giver = reached
    WHERE NOT EXISTS (FROM recurring.reach k WHERE k.property_id = r.property_id AND k.reached = taker)
)
SELECT property_id, reached AS successor_id, handovers
FROM expired LEFT JOIN (FROM reach WHERE reached NOT IN (FROM expired)) USING (property_id)
