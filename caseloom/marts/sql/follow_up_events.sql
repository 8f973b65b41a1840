-- The reminders and reports on the followed requests, details carried.
-- uses: followed_requests, entry_attributes
SELECT m.avance_id, m.ordinal, r._id AS id_solicitud, a.usuario AS id_usuario, a.fecha,
       m.type_name AS tipo_intervencion, m.detalle, u.nombre AS nombre_usuario,
       if(m.type_name = 'Informe', 'Aval de traslado', r.tipo) AS tipo,
       if(m.type_name = 'Informe', m.detalle, r.subtipo) AS subtipo
FROM followed_requests r
JOIN avances a ON a.peticion = r._id
JOIN entry_attributes m ON m.avance_id = a._id
LEFT JOIN usuarios u ON u._id = a.usuario
WHERE m.type_name IN ('Reiteratorio', 'Informe')
