-- uses: entry_states
SELECT p._id, p.area AS area_id, last(e.state ORDER BY e.fecha, e._id) AS estado,
       greatest(p.fechaIngreso, max(e.fecha)) AS last_activity,
       (DATE '2025-01-01' - last_activity::DATE)::INT AS idle_days, count(e._id) AS entries
FROM peticions p
LEFT JOIN entry_states e ON e.peticion = p._id AND e.fecha < TIMESTAMP '2025-01-01'
WHERE p.fechaIngreso < TIMESTAMP '2025-01-01'
GROUP BY p._id, p.area, p.fechaIngreso
HAVING idle_days >= 90 AND last(e.closes ORDER BY e.fecha, e._id) IS NOT TRUE
