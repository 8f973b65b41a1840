-- uses: person_timeline, extract_requests, enrich_requests
SELECT t.*, r.fecha, r.hora, r.fechaingreso, l.estado AS ultimo_estado, r.fechaultimoavance, r.lugar,
       l.tipolugar, l.area, l.canal, l.parent_area, l.tipo, l.subtipo, r.urgencia
FROM person_timeline t
JOIN extract_requests r ON r._id = t.id_solicitud
JOIN enrich_requests l ON l._id = t.id_solicitud
