-- The typed records in all address answers.
-- uses: address_features
SELECT * EXCLUDE (bad) FROM address_features WHERE NOT bad
