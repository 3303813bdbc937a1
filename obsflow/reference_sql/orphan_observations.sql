-- Raw labels matching no location label after NFC, trimming and lower-casing.
WITH r AS (SELECT city, count(*) AS rows FROM weather_raw GROUP BY city),
k AS (SELECT DISTINCT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS norm FROM locations WHERE city IS NOT NULL)
SELECT city, rows FROM r
WHERE city IS NULL OR lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) NOT IN (SELECT norm FROM k)
