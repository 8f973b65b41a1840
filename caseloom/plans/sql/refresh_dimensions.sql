WITH names(coleccion, tabla) AS (
    VALUES ('avanceestados', 'avanceestados'), ('canals', 'canal'),
           ('entidadjuridicas', 'entidadesjuridicas'), ('generos', 'generos'),
           ('institucions', 'instituciones'), ('lugars', 'lugares'),
           ('tipoidentificacions', 'tipoidentificacion'), ('tipolugars', 'tipolugar'),
           ('tipometadatos', 'tipometadato'), ('tipopeticions', 'tipopeticions')
)
SELECT 'areas' AS tabla, _id, nombre, parent FROM areas
UNION ALL BY NAME
SELECT tabla, _id, nombre, if(tabla IN ('lugares', 'tipopeticions'), tipo, NULL) AS tipo,
       if(tabla = 'tipometadato', tieneFecha, NULL) AS tienefecha
FROM catalogos JOIN names USING (coleccion)
UNION ALL BY NAME
SELECT 'usuarios' AS tabla, _id, nombre, cuil, area, apellido FROM usuarios
