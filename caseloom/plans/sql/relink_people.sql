-- uses: listed_people, first_links, guard_steps, load_affected_people, load_responsible_people
WITH people AS (
    SELECT 'afectada' AS tabla, _id, _id IN (SELECT _id FROM personaafectadas) AS was_known
    FROM load_affected_people
    UNION ALL
    SELECT 'responsable', _id, _id IN (SELECT _id FROM personaresponsables)
    FROM load_responsible_people
), lists AS (
    SELECT *, if(len(ids) = 1, nullif(ids[1], ''), NULL) AS single FROM listed_people
), reloaded AS (
    SELECT l.tabla, l.solicitud_id, l.ids, coalesce(l.single, earlier.single) AS single
    FROM lists l
    JOIN guard_steps g ON g._id = l.solicitud_id AND g.stored_seq IS NOT DISTINCT FROM l.seq
    LEFT JOIN lists earlier
        ON earlier.tabla = l.tabla AND earlier.solicitud_id = l.solicitud_id AND earlier.seq IS NULL
    WHERE g.coleccion = 'peticions' AND g.is_last
), shared AS (
    SELECT tabla, solicitud_id, unnest(ids) AS _id FROM reloaded WHERE len(ids) > 1
)
SELECT p.tabla, p._id, f.solicitud_id AS previous_solicitud_id,
       coalesce(
           (SELECT max(solicitud_id) FROM shared s WHERE s.tabla = p.tabla AND s._id = p._id),
           (SELECT max(solicitud_id) FROM reloaded r WHERE r.tabla = p.tabla AND r.single = p._id),
           f.solicitud_id) AS solicitud_id
FROM people p
LEFT JOIN first_links f ON f.tabla = p.tabla AND f._id = if(p.was_known, p._id, NULL)
