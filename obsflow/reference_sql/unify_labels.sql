-- Curated rows with one spelling for each city: the one that most of its rows have.
WITH l AS (SELECT city, count(*) AS n,
    lower(regexp_replace(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized
  FROM weather_curated WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT city, first_value(city) OVER (PARTITION BY normalized ORDER BY n DESC, city) AS kept FROM l)
SELECT c.* REPLACE (k.kept AS city) FROM weather_curated c LEFT JOIN k ON c.city = k.city
