WITH objects AS (
    SELECT seq, CASE WHEN json_valid(doc) THEN doc END AS doc FROM parches
), newest AS (
    SELECT doc ->> 'id_unico' AS _id, arg_max(doc, seq) AS doc
    FROM objects
    WHERE json_type(doc, '$.id_unico') = 'VARCHAR'
    GROUP BY ALL
), paths AS (
    SELECT _id, doc, unnest(['$.nombre', '$.apellido', '$.unidad', '$.pabellon', '$.edad', '$.activo',
                             '$.observación', '$.contacto.interno', '$.contacto.vinculo']) AS path
    FROM newest
), found AS (
    SELECT _id, doc, path,
           if(json_type(doc, path) = 'VARCHAR', nullif(nullif(doc ->> path, 'NaN'), 'NaT'), NULL) AS text,
           if(json_type(doc, path) LIKE '%BIGINT', try_cast(doc ->> path AS BIGINT), NULL) AS number,
           if(json_type(doc, path) = 'BOOLEAN', try_cast(doc ->> path AS BOOLEAN), NULL) AS flag
    FROM paths
)
SELECT _id,
       max(text) FILTER (path = '$.nombre') AS nombre,
       max(text) FILTER (path = '$.apellido') AS apellido,
       max(text) FILTER (path = '$.unidad') AS unidad,
       max(number) FILTER (path = '$.pabellon') AS pabellon,
       max(coalesce(text, number::VARCHAR)) FILTER (path = '$.edad') AS edad,
       max(flag) FILTER (path = '$.activo') AS activo,
       max(text) FILTER (path = '$.observación') AS observacion,
       max(number) FILTER (path = '$.contacto.interno') AS contacto_interno,
       max(text) FILTER (path = '$.contacto.vinculo') AS contacto_vinculo,
       nullif(nullif(coalesce(list_aggregate(
           [item ->> '$' FOR item IN json_extract(doc, '$.causas[*]') IF json_type(item) = 'VARCHAR'],
           'string_agg', ','), ''), 'NaN'), 'NaT') AS causas_ids
FROM found
GROUP BY _id, doc
