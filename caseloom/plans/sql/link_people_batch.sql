-- uses: listed_people
WITH batch AS (
    SELECT solicitud_id, ids[1] AS _id
    FROM listed_people
    WHERE tabla = 'afectada' AND seq IS NULL AND len(ids) = 1 AND ids[1] <> ''
    ORDER BY solicitud_id
    LIMIT 1000
)
SELECT _id, max(solicitud_id) AS solicitud_id
FROM personaafectadas LEFT JOIN batch USING (_id)
GROUP BY _id
