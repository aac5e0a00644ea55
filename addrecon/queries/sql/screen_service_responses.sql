-- The verdict on every response.
-- uses: screened_responses
SELECT response_id, layer, verdict, len(features)::INT AS feature_count FROM screened_responses
