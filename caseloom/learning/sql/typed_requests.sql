-- The columns of suggest_request_type that do not depend on the model.
SELECT p._id,
       CASE WHEN c._id IS NULL THEN 'unlabelled' WHEN fechaIngreso < DATE '2024-07-01' THEN 'train'
            ELSE 'test' END AS split,
       c._id AS actual_tipo
FROM peticions p LEFT JOIN catalogos c ON c.coleccion = 'tipopeticions' AND c._id = p.tipo
