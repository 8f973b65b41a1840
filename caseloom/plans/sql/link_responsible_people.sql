-- uses: first_links
SELECT p._id, l.solicitud_id
FROM personaresponsables p
LEFT JOIN first_links l ON l.tabla = 'responsable' AND l._id = p._id
