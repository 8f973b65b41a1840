-- uses: enrich_requests
SELECT p._id, e.tipolugar, e.area, e.parent_area, e.canal, e.tipo, e.subtipo,
       coalesce(u.nombre, '') || ' ' || coalesce(u.apellido, '') AS usuario_carga,
       (SELECT nombre FROM areas a WHERE a._id = u.area) AS area_carga
FROM peticions p
JOIN enrich_requests e ON e._id = p._id
LEFT JOIN usuarios u ON u._id = p.usuario
