-- Each response once, with its verdict and, if it is usable, its features.
WITH parsed AS (
    SELECT *, if(status_code = 200 AND json_valid(body), body, NULL)::JSON AS document
    FROM (SELECT DISTINCT * FROM service_response)
)
SELECT * EXCLUDE (document),
       if(json_type(document, '$.features') = 'ARRAY', json_extract(document, '$.features[*]'), NULL) AS features,
       CASE WHEN status_code IS NULL THEN 'NO_RESPONSE'
            WHEN status_code <> 200 THEN 'HTTP_ERROR'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
            WHEN features IS NULL THEN 'NO_FEATURES'
            WHEN json_extract(document, '$.exceededTransferLimit')::VARCHAR = 'true' THEN 'TRUNCATED'
            WHEN len(features) = 0 THEN 'EMPTY'
            ELSE 'OK' END AS verdict
FROM parsed
