-- Top-level fields of successful bodies with their value kind, body count and first appearance.
WITH s AS (SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM responses) WHERE COALESCE(status = 200, false) AND COALESCE(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END, false)),
e AS (SELECT fetched_at, body, unnest(json_keys(body)) AS field FROM s),
k AS (SELECT field, fetched_at, CASE WHEN json_type(body, '$."' || field || '"') = 'OBJECT' THEN 'object' WHEN json_type(body, '$."' || field || '"') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
    WHEN json_type(body, '$."' || field || '"') = 'VARCHAR' THEN 'string' WHEN json_type(body, '$."' || field || '"') = 'BOOLEAN' THEN 'boolean' WHEN json_type(body, '$."' || field || '"') = 'NULL' THEN 'null' ELSE 'other' END AS kind FROM e)
SELECT field,
  CASE WHEN count(*) FILTER (WHERE kind <> 'null') = 0 THEN 'null'
       WHEN count(DISTINCT kind) FILTER (WHERE kind <> 'null') = 1 AND max(kind) FILTER (WHERE kind <> 'null') <> 'other'
         THEN max(kind) FILTER (WHERE kind <> 'null')
       ELSE 'mixed' END AS kind,
  count(*) AS bodies, min(fetched_at) AS first_seen
FROM k GROUP BY field
