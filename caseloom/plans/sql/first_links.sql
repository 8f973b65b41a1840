-- The request that wins each listed id in the full reading.
-- uses: listed_people
SELECT tabla, _id, solicitud_id
FROM (SELECT tabla, solicitud_id, len(ids) > 1 AS several, unnest(ids) AS _id
      FROM listed_people WHERE seq IS NULL)
QUALIFY row_number() OVER (PARTITION BY tabla, _id ORDER BY several DESC, solicitud_id DESC) = 1
