-- Keys of the current map with their rows, NULL values, first and last appearance and usual unit.
WITH e AS (SELECT ingestion_timestamp, current_units, unnest(map_entries(current)) AS kv FROM weather_raw WHERE current IS NOT NULL),
f AS (SELECT kv.key AS key, kv.value AS value, current_units[kv.key] AS unit, ingestion_timestamp FROM e),
s AS (SELECT key, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
        min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen FROM f GROUP BY key),
u AS (SELECT key, unit, count(*) AS n FROM f WHERE unit IS NOT NULL GROUP BY ALL),
b AS (SELECT key, arg_min_null(unit, (-n, unit)) AS unit FROM u GROUP BY key)
SELECT s.key, rows, null_values, first_seen, last_seen, b.unit FROM s LEFT JOIN b USING (key)
