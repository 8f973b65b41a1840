-- The columns of predict_days_to_close that do not depend on the model.
-- uses: entry_states
SELECT p._id,
       CASE WHEN count(e._id) = 0 THEN 'open' WHEN fechaIngreso < DATE '2024-07-01' THEN 'train'
            ELSE 'test' END AS split,
       (min(e.fecha)::DATE - fechaIngreso::DATE)::INT AS actual_days
FROM peticions p
LEFT JOIN entry_states e ON e.peticion = p._id AND e.closes AND e.fecha >= p.fechaIngreso
WHERE fechaIngreso IS NOT NULL
GROUP BY p._id, fechaIngreso
