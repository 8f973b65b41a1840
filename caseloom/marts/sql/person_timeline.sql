-- uses: enrich_affected_people, extract_affected_people, entry_attributes
SELECT e.solicitud_id AS id_solicitud, s.nombre AS avance_estado, a.fecha AS fecha_avance,
       m.type_name AS tipo_metadato, m.detalle AS metadato, p.edad, e.genero AS afectada_genero,
       p._id AS id_afectada, p.nacionalidad AS afectada_nacionalidad,
       p.ocupacion AS afectada_ocupacion, e.rango_etario AS afectada_rango_etario,
       e.rango_etario_infantil AS afectada_rango_etario_infantil
FROM enrich_affected_people e
JOIN extract_affected_people p USING (_id)
LEFT JOIN avances a ON a.peticion = e.solicitud_id
LEFT JOIN catalogos s ON s.coleccion = 'avanceestados' AND s._id = a.estado
LEFT JOIN entry_attributes m ON m.avance_id = a._id
WHERE e.solicitud_id IS NOT NULL
