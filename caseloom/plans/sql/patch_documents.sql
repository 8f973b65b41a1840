WITH objects AS (
    SELECT seq, CASE WHEN json_valid(doc) THEN doc END AS doc FROM parches
), keyed AS (
    SELECT seq, doc, doc ->> 'id_unico' AS id_unico
    FROM objects
    WHERE json_type(doc, '$.id_unico') = 'VARCHAR'
)
SELECT id_unico, f.key AS campo,
       CASE WHEN f.type = 'VARCHAR' THEN 'string'
            WHEN f.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(f.type)
            ELSE 'number' END AS kind,
       f.value ->> '$' AS valor, seq
FROM keyed, json_each(doc) AS f
QUALIFY row_number() OVER (PARTITION BY id_unico, f.key ORDER BY seq DESC) = 1
