-- uses: followed_requests, follow_up_events
SELECT r._id AS id_solicitud, r.usuario_id AS id_usuario, r.fechaIngreso AS fecha,
       'Carga' AS tipo_intervencion, NULL::VARCHAR AS detalle, u.nombre AS nombre_usuario,
       r.tipo, r.subtipo
FROM followed_requests r LEFT JOIN usuarios u ON u._id = r.usuario_id
UNION ALL
SELECT id_solicitud, id_usuario, fecha, tipo_intervencion, NULL, nombre_usuario, tipo,
       if(tipo_intervencion = 'Informe', NULL, subtipo)
FROM follow_up_events
