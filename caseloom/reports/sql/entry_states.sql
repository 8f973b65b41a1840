-- Dated progress entries with their state's name and whether that closes the request.
SELECT a._id, a.peticion, a.fecha, c.nombre AS state,
       coalesce(c.nombre IN ('Finalizada', 'Archivada'), false) AS closes
FROM avances a
LEFT JOIN catalogos c ON c.coleccion = 'avanceestados' AND c._id = a.estado
WHERE a.fecha IS NOT NULL
