-- uses: readings, reading_fields
WITH kinds AS (
    SELECT coleccion, campo, corrida,
           CASE WHEN type = 'OBJECT' AND json_keys(value) = ['$oid'] THEN 'object_id'
                WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer'
                WHEN type = 'DOUBLE' THEN 'decimal'
                WHEN type = 'VARCHAR' THEN 'string'
                ELSE lower(type) END AS kind
    FROM reading_fields
)
SELECT coleccion, campo, kind, count(*) AS doc_count,
       count(*) / (SELECT count(object) FROM readings r WHERE r.coleccion = k.coleccion) AS share,
       min(corrida) AS first_night, max(corrida) AS last_night
FROM kinds k
GROUP BY coleccion, campo, kind
