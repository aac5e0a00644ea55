-- The listed type that stored addresses give for each unlisted type of the authority.
-- uses: property_authority_links, stored_addresses
WITH pairs AS (
    SELECT unnest(['road_type', 'unit_type', 'level_type']) AS kind,
           upper(unnest([roadtype, unittype, leveltype])) AS alias,
           upper(unnest([road_1_type, unit_type, level_type])) AS proposed_type
    FROM property_authority_links
    JOIN authority_records USING (objectid)
    JOIN reg_property USING (property_id)
    JOIN stored_addresses USING (address_id)
    WHERE records_of_property = 1
), tallies AS (
    SELECT *, count(*) AS votes
    FROM pairs
    WHERE alias IS NOT NULL
      AND EXISTS (FROM reg_code c WHERE c.kind = pairs.kind AND upper(c.name) = proposed_type)
      AND NOT EXISTS (FROM reg_code c WHERE c.kind = pairs.kind AND upper(c.name) = pairs.alias)
    GROUP BY ALL
)
SELECT *, sum(votes) OVER (PARTITION BY kind, alias)::BIGINT AS total_votes,
       votes / total_votes AS confidence
FROM tallies
QUALIFY row_number() OVER (PARTITION BY kind, alias ORDER BY votes DESC, proposed_type) = 1
