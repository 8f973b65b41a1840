-- What each lookup finds for every request, after the full reading (run 1) and after the later
-- nights (run 2). A group of labels is null when its lookup finds no row.
-- uses: extract_requests, extract_progress, load_requests, load_progress, guard_steps
WITH first_entries AS (
    SELECT run, solicitud_id, usuario_id
    FROM (SELECT 1 AS run, * FROM extract_progress UNION ALL SELECT 2, * FROM load_progress)
    QUALIFY row_number() OVER (PARTITION BY run, solicitud_id ORDER BY fecha NULLS LAST, _id) = 1
), first_run AS (
    SELECT r.* REPLACE (if(f.run IS NULL, r.usuario_id, f.usuario_id) AS usuario_id)
    FROM extract_requests r LEFT JOIN first_entries f ON f.run = 1 AND f.solicitud_id = r._id
), never_replaced AS (
    SELECT r._id, r.usuario_id
    FROM first_run r JOIN guard_steps g USING (_id)
    WHERE g.coleccion = 'peticions' AND g.is_last AND g.stored_seq IS NULL
), created AS (
    SELECT 1 AS run, * FROM first_run
    UNION ALL
    SELECT 2, r.* REPLACE (CASE WHEN f.run IS NOT NULL THEN f.usuario_id
                                WHEN k._id IS NOT NULL THEN k.usuario_id
                                ELSE r.usuario_id END AS usuario_id)
    FROM load_requests r
    LEFT JOIN first_entries f ON f.run = 2 AND f.solicitud_id = r._id
    LEFT JOIN never_replaced k ON k._id = r._id
), named AS (
    SELECT c.coleccion, c._id, {'name': c.nombre, 'above': p.nombre} AS found
    FROM catalogos c LEFT JOIN catalogos p ON p.coleccion = c.coleccion AND p._id = c.tipo
    UNION ALL
    SELECT 'area table', a._id, {'name': a.nombre, 'above': p.nombre}
    FROM areas a LEFT JOIN areas p ON p._id = a.parent
    UNION ALL
    SELECT 'user table', u._id, {'name': concat(u.nombre, ' ', u.apellido), 'above': a.nombre}
    FROM usuarios u LEFT JOIN areas a ON a._id = u.area
    UNION ALL
    SELECT 'unit table', nombre, {'name': max(complejo), 'above': NULL} FROM unidades GROUP BY nombre
)
SELECT run, _id, usuario_id,
       (SELECT found FROM named n WHERE coleccion = 'tipolugars' AND n._id = tipolugar_id) AS place,
       (SELECT found FROM named n WHERE coleccion = 'area table' AND n._id = area_id) AS office,
       (SELECT found FROM named n WHERE coleccion = 'canals' AND n._id = canal_id) AS channel,
       (SELECT found FROM named n WHERE coleccion = 'tipopeticions' AND n._id = subtipo_id) AS kind,
       (SELECT found FROM named n WHERE coleccion = 'avanceestados' AND n._id = estado_id) AS state,
       (SELECT found FROM named n WHERE coleccion = 'user table' AND n._id = usuario_id) AS author,
       (SELECT found FROM named n WHERE coleccion = 'unit table' AND n._id = lugar) AS unit
FROM created
