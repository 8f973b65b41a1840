-- uses: read_attributes
WITH elements AS (
    SELECT if(m.origin = 'avances', a.peticion, m.owner_id) AS request, c.nombre AS name,
           nullif(m.detalle, '') AS text, m.fecha AS day,
           row_number() OVER (ORDER BY m.origin = 'avances', a.fecha NULLS FIRST, a._id, m.ordinal) AS n
    FROM read_attributes m
    LEFT JOIN avances a ON a._id = if(m.origin = 'avances', m.owner_id, NULL)
    LEFT JOIN catalogos c ON c.coleccion = 'tipometadatos' AND c._id = m.tipo
    WHERE m.seq IS NULL
)
SELECT p._id,
       arg_max(text, n) FILTER (name = 'Expediente') AS expediente,
       arg_max(text, n) FILTER (name = 'Oficio') AS oficio,
       arg_max(text, n) FILTER (name = 'Observación') AS observacion,
       arg_max(day, n) FILTER (name = 'Audiencia') AS audiencia,
       arg_max(day, n) FILTER (name = 'Turno asignado') AS turno,
       count(n) AS elements
FROM peticions p LEFT JOIN elements e ON e.request = p._id
GROUP BY p._id
