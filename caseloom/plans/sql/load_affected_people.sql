-- uses: flat_affected_people, guard_steps
SELECT f.* EXCLUDE (seq)
FROM flat_affected_people f
JOIN guard_steps g ON g._id = f._id AND g.stored_seq IS NOT DISTINCT FROM f.seq
WHERE g.coleccion = 'personaafectadas' AND g.is_last
