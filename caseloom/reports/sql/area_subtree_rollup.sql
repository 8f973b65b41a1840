-- uses: area_ancestors
SELECT a._id, a.nombre, count(DISTINCT u._id) AS subtree_areas,
       count(DISTINCT p._id) FILTER (p.area = a._id) AS own_requests,
       count(DISTINCT p._id) AS subtree_requests, count(e._id) AS subtree_entries
FROM areas a
JOIN area_ancestors u ON u.ancestor = a._id
LEFT JOIN peticions p ON p.area = u._id
LEFT JOIN avances e ON e.peticion = p._id
GROUP BY a._id, a.nombre
