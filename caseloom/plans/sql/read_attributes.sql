-- Every element of `metadatos` in every reading of a request or a progress entry.
-- uses: request_readings, entry_readings
WITH owners AS (
    SELECT 'peticions' AS origin, _id, seq, 1 AS copies, metadatos FROM request_readings
    UNION ALL
    SELECT 'avances', _id, seq, copies, metadatos FROM entry_readings
), elements AS (
    SELECT origin, _id AS owner_id, seq, copies, unnest(metadatos) AS e,
           generate_subscripts(metadatos, 1)::INT AS ordinal
    FROM owners
)
SELECT origin, owner_id, seq, copies, ordinal, e._id, e.tipo, e.detalle, e.fecha AS fecha_text,
       try_cast(regexp_extract(e.fecha, '^\d{4}-\d\d-\d\d') AS DATE) AS fecha
FROM elements
