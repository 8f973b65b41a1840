-- uses: extract_requests, load_requests, enrich_requests, reenrich_requests, extract_progress
-- uses: load_progress, load_applicants, first_links, relink_people, read_attributes
WITH runs(run) AS (VALUES (1), (2)), requests AS (
    SELECT 1 AS run, _id, fechaingreso, area, parent_area
    FROM extract_requests JOIN enrich_requests USING (_id)
    UNION ALL
    SELECT 2, _id, fechaingreso, area, parent_area FROM load_requests JOIN reenrich_requests USING (_id)
), entries AS (
    SELECT 1 AS run, _id, solicitud_id FROM extract_progress
    UNION ALL
    SELECT 2, _id, solicitud_id FROM load_progress
), people AS (
    SELECT 1 AS run, tabla, solicitud_id
    FROM (SELECT 'afectada' AS tabla, _id FROM personaafectadas
          UNION ALL SELECT 'responsable', _id FROM personaresponsables)
    LEFT JOIN first_links USING (tabla, _id)
    UNION ALL
    SELECT 2, tabla, solicitud_id FROM relink_people
), attributes AS (
    SELECT run, origin, _id, first(owner_id ORDER BY seq NULLS FIRST, owner_id, ordinal) AS owner,
           last(tipo ORDER BY seq NULLS FIRST, owner_id, ordinal) AS type_id
    FROM read_attributes JOIN runs ON run = 2 OR seq IS NULL
    WHERE _id IS NOT NULL AND tipo IS NOT NULL
    GROUP BY run, origin, _id
), details AS (
    SELECT run, _id, last(detalle ORDER BY seq NULLS FIRST, owner_id, ordinal) AS detalle
    FROM read_attributes JOIN runs ON run = 2 OR seq IS NULL
    WHERE origin = 'avances' AND tipo IS NOT NULL
    GROUP BY run, _id
), steps AS (
    SELECT r.*, c.nombre AS type_name, d.detalle
    FROM requests r
    LEFT JOIN entries e ON e.run = r.run AND e.solicitud_id = r._id
    LEFT JOIN attributes a ON a.run = r.run AND a.origin = 'avances' AND a.owner = e._id
    LEFT JOIN details d ON d.run = r.run AND d._id = a._id
    LEFT JOIN catalogos c ON c.coleccion = 'tipometadatos' AND c._id = a.type_id
), stored(run, tabla, request) AS (
    SELECT run, 'solicitudes', _id FROM requests
    UNION ALL SELECT run, 'avances', solicitud_id FROM entries
    UNION ALL SELECT run, if(origin = 'avances', 'metadatos', 'solicitudmetadatos'), owner FROM attributes
    UNION ALL SELECT * FROM people
    UNION ALL SELECT 1, 'solicitante', NULL FROM solicitantes
    UNION ALL SELECT 2, 'solicitante', NULL FROM load_applicants
    UNION ALL
    SELECT s.run, 'da_afectadaedadgenero', s._id
    FROM steps s JOIN people p ON p.run = s.run AND p.tabla = 'afectada' AND p.solicitud_id = s._id
    UNION ALL
    SELECT run, 'intervenciones_poblacion', _id
    FROM (SELECT * FROM requests
          UNION ALL BY NAME SELECT * FROM steps WHERE type_name IN ('Reiteratorio', 'Informe'))
    WHERE area = 'Dirección de Población en Contexto de Encierro y Derechos Humanos'
      AND fechaingreso >= DATE '2023-05-02'
    UNION ALL
    SELECT run, 'beneficios_af', _id
    FROM steps
    WHERE type_name = 'Tipo de beneficio'
      AND parent_area IN ('Dirección Instituto de Clasificación',
                          'Dirección de asistencia y tratamiento - SPB')
    GROUP BY run, _id, detalle
), expected AS (
    SELECT run, unnest(['solicitudes', 'solicitudmetadatos', 'avances', 'metadatos', 'afectada',
                        'responsable', 'solicitante', 'da_afectadaedadgenero',
                        'intervenciones_poblacion', 'beneficios_af']) AS tabla
    FROM runs
)
SELECT e.run AS run_number, e.tabla, count(s.run) AS row_count,
       if(e.tabla IN ('metadatos', 'solicitante'), NULL, count(DISTINCT request)) AS request_count
FROM expected e LEFT JOIN stored s ON s.run = e.run AND s.tabla = e.tabla
GROUP BY e.run, e.tabla
