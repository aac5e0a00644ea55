-- Why the automatic rule takes or skips each property with an incomplete address.
-- uses: stored_addresses, current_property_lots
SELECT property_id,
       CASE WHEN create_user IS DISTINCT FROM 'ADAPTER' THEN 'NOT_AUTOMATIC'
            WHEN end_date IS NOT NULL THEN 'EXPIRED'
            WHEN create_date IS NULL OR create_date <= TIMESTAMP '2023-11-03' THEN 'NOT_RECENT'
            WHEN NOT EXISTS (FROM reg_suburb s WHERE s.suburb_id = counted.suburb_id) THEN 'NO_SUBURB'
            WHEN current_holders = 0 THEN 'NO_HOLDER'
            WHEN current_lots = 0 THEN 'NO_LOT'
            ELSE 'SELECTED' END AS verdict,
       current_holders, current_lots
FROM (
    SELECT p.*, suburb_id,
           (SELECT count(*) FROM reg_responsibility r
            WHERE r.property_id = p.property_id AND r.end_date IS NULL) AS current_holders,
           (SELECT count(DISTINCT lot_id) FROM current_property_lots l
            WHERE l.property_id = p.property_id) AS current_lots
    FROM reg_property p JOIN stored_addresses USING (address_id)
    WHERE incomplete) counted
