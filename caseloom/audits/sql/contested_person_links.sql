-- uses: first_links
WITH claims AS (
    SELECT DISTINCT _id AS solicitud_id, unnest(afectadas) AS persona_id FROM peticions
), judged AS (
    SELECT c.persona_id, c.solicitud_id, w.solicitud_id AS winner_id,
           count(*) OVER (PARTITION BY c.persona_id) AS claims
    FROM claims c
    JOIN personaafectadas p ON p._id = c.persona_id
    JOIN first_links w ON w.tabla = 'afectada' AND w._id = c.persona_id
)
SELECT *, solicitud_id NOT IN (SELECT winner_id FROM judged) AS request_vanishes
FROM judged
WHERE solicitud_id <> winner_id
