-- Place names written in two or more ways.
WITH l AS (SELECT city, count(*) AS n FROM locations WHERE city IS NOT NULL GROUP BY city)
SELECT lower(regexp_replace(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized,
  list_sort(list(city)) AS variants, sum(n) AS locations
FROM l GROUP BY 1 HAVING count(*) >= 2
