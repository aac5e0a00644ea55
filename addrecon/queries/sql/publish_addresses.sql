-- The address table after the valid updates.
-- uses: address_updates
SELECT * FROM reg_address ANTI JOIN address_updates USING (address_id)
UNION ALL BY NAME
SELECT u.* EXCLUDE (property_id, objectid), lot_no,
       coalesce(version_no, 0) + count(*) OVER (PARTITION BY address_id) AS version_no,
       'PYTHON' AS update_user, TIMESTAMP '2024-02-01' AS update_date
FROM address_updates u JOIN reg_address USING (address_id)
QUALIFY property_id = max(property_id) OVER (PARTITION BY address_id)
