-- Every feature of every usable response, with its attributes as JSON.
-- uses: screened_responses
SELECT response_id, layer, sent_at, generate_subscripts(features, 1)::INT AS feature_no,
       json_extract(unnest(features), '$.attributes') AS attributes
FROM screened_responses
