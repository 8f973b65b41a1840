-- The benefits mart of the full reading ('before') and of each document's last reading ('after').
-- uses: request_readings, entry_readings, read_attributes
WITH states(state) AS (VALUES ('before'), ('after')), requests AS (
    SELECT state, _id, area
    FROM request_readings JOIN states ON state = 'after' OR seq IS NULL
    QUALIFY row_number() OVER (PARTITION BY state, _id ORDER BY seq DESC NULLS LAST) = 1
), entries AS (
    SELECT state, _id, seq, peticion
    FROM entry_readings JOIN states ON state = 'after' OR seq IS NULL
    QUALIFY row_number() OVER (PARTITION BY state, _id ORDER BY seq DESC NULLS LAST) = 1
), facts AS (
    SELECT (r.state, r._id) AS request, r.state, r._id, c.nombre AS name, m.detalle, m.fecha
    FROM requests r
    JOIN areas a ON a._id = r.area
    JOIN areas above ON above._id = a.parent
    JOIN entries e ON e.state = r.state AND e.peticion = r._id
    JOIN read_attributes m
        ON m.origin = 'avances' AND m.owner_id = e._id AND m.seq IS NOT DISTINCT FROM e.seq
    JOIN catalogos c ON c.coleccion = 'tipometadatos' AND c._id = m.tipo
    WHERE above.nombre IN ('Dirección Instituto de Clasificación',
                           'Dirección de asistencia y tratamiento - SPB')
), asked AS (
    SELECT DISTINCT request AS own, state, _id, detalle AS pedido,
           'Resultado: ' || coalesce(detalle, 'N/A') AS answer
    FROM facts
    WHERE name = 'Tipo de beneficio'
)
SELECT state, _id AS solicitud_id, 'Tipo de beneficio' AS tipo_de_pedido, pedido,
       (SELECT max(name) FROM facts WHERE request = own AND name = answer) AS tipo_resultado,
       (SELECT max(detalle) FROM facts WHERE request = own AND name = answer) AS resultado,
       (SELECT max(fecha) FROM facts WHERE request = own AND name = 'Fecha del acta') AS fecha_acta,
       (SELECT max(fecha) FROM facts WHERE request = own AND name = 'Fecha de salida SPB') AS fecha_spb,
       (SELECT max(detalle) FROM facts WHERE request = own AND name = 'Número del acta') AS numero_acta
FROM asked
