-- The attributes of the progress entries in the full reading, with their type's name.
-- uses: read_attributes
SELECT m.owner_id AS avance_id, m.ordinal, m.tipo, c.nombre AS type_name, m.detalle, m.fecha
FROM read_attributes m
LEFT JOIN catalogos c ON c.coleccion = 'tipometadatos' AND c._id = m.tipo
WHERE m.origin = 'avances' AND m.seq IS NULL
