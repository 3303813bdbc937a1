-- Successful bodies naming a city that differs from the requested one.
WITH s AS (SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM responses) WHERE (COALESCE(status = 200, false) AND city IS NOT NULL AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)) AND CASE WHEN json_valid(body) THEN json_type(body, '$.city') = 'VARCHAR' ELSE false END)
SELECT response_id, location_id, city, json_extract_string(body, '$.city') AS body_city FROM s
WHERE lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) <> lower(regexp_replace(nfc_normalize(json_extract_string(body, '$.city')), '^\s+|\s+$', '', 'g'))
