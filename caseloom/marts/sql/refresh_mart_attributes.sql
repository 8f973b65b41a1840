-- uses: person_timeline, load_requests, request_labels
SELECT t.*, r.fecha, r.hora, r.fechaingreso, coalesce(n.state.name, o.state.name) AS ultimo_estado,
       r.fechaultimoavance, r.lugar, n.place.name AS tipolugar, n.office.name AS area,
       n.channel.name AS canal, n.office.above AS parent_area, n.kind.above AS tipo,
       n.kind.name AS subtipo, r.urgencia
FROM person_timeline t
JOIN load_requests r ON r._id = t.id_solicitud
JOIN request_labels o ON o.run = 1 AND o._id = r._id
JOIN request_labels n ON n.run = 2 AND n._id = r._id
