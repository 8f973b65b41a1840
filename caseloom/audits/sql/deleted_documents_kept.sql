-- uses: deleted_documents, load_requests, reenrich_requests, load_progress
-- uses: load_progress_metadata, relink_people
WITH requests AS (
    SELECT _id AS request,
           area = 'Dirección de Población en Contexto de Encierro y Derechos Humanos'
               AND fechaingreso >= DATE '2023-05-02' AS is_followed,
           parent_area IN ('Dirección Instituto de Clasificación',
                           'Dirección de asistencia y tratamiento - SPB') AS has_benefits
    FROM load_requests JOIN reenrich_requests USING (_id)
), steps AS (
    SELECT r.*, e._id AS entry, c.nombre AS type_name, m.detalle
    FROM requests r
    LEFT JOIN load_progress e ON e.solicitud_id = r.request
    LEFT JOIN load_progress_metadata m ON m.avance_id = e._id
    LEFT JOIN catalogos c ON c.coleccion = 'tipometadatos' AND c._id = m.tipometadato_id
), people_steps AS (
    SELECT request, entry, p._id AS person
    FROM steps JOIN relink_people p ON p.tabla = 'afectada' AND p.solicitud_id = request
), follow_ups AS (
    SELECT * FROM steps WHERE is_followed AND type_name IN ('Reiteratorio', 'Informe')
), asked AS (
    SELECT * FROM steps WHERE has_benefits AND type_name = 'Tipo de beneficio'
), made(mart, coleccion, _id) AS (
    SELECT 'da_afectadaedadgenero', unnest(['peticions', 'avances', 'personaafectadas']),
           unnest([request, entry, person])
    FROM people_steps
    UNION ALL
    SELECT 'intervenciones_poblacion', unnest(['peticions', 'avances']), unnest([request, entry])
    FROM follow_ups
    UNION ALL SELECT 'intervenciones_poblacion', 'peticions', request FROM requests WHERE is_followed
    UNION ALL SELECT 'beneficios_af', 'peticions', request FROM asked GROUP BY request, detalle
    UNION ALL SELECT 'beneficios_af', 'avances', entry FROM asked GROUP BY entry, detalle
)
SELECT coleccion, _id, deleted_at, corrida, mart, count(*) AS mart_rows
FROM deleted_documents JOIN made USING (coleccion, _id)
GROUP BY ALL
