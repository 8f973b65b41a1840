SELECT peticion AS solicitud_id, count(*) AS entries,
       first(usuario ORDER BY fecha NULLS LAST, _id) AS creator_id,
       last(_id ORDER BY fecha NULLS FIRST, _id) AS last_avance_id,
       last(estado ORDER BY fecha NULLS FIRST, _id) AS estado_id, max(fecha) AS last_fecha
FROM avances
WHERE peticion IS NOT NULL
GROUP BY peticion
