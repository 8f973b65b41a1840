-- uses: flat_requests, guard_steps
SELECT f.* EXCLUDE (seq)
FROM flat_requests f
JOIN guard_steps g ON g._id = f._id AND g.stored_seq IS NOT DISTINCT FROM f.seq
WHERE g.coleccion = 'peticions' AND g.is_last
