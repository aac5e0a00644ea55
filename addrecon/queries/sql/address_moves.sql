-- Where each repaired property ends up if shared addresses are split. New ids are left open.
-- uses: address_updates
WITH grouped AS (
    SELECT * EXCLUDE (property_id, objectid), list(property_id) AS members
    FROM address_updates GROUP BY ALL
), residents AS (
    SELECT address_id, count(*) AS residents FROM reg_property GROUP BY ALL
)
SELECT unnest(members) AS property_id, if(len(members) = residents, 'IN_PLACE', 'MOVED') AS action,
       address_id AS old_address_id,
       if(len(members) = residents, coalesce(version_no, 0) + residents, 1) AS version_no,
       grouped.suburb_id, len(members) AS properties_at_address
FROM grouped JOIN residents USING (address_id) JOIN reg_address USING (address_id)
