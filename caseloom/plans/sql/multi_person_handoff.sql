-- uses: listed_people
WITH exported AS (
    SELECT tabla, solicitud_id, string_split(array_to_string(ids, ','), ',') AS tokens
    FROM listed_people
    WHERE seq IS NULL
)
SELECT tabla, solicitud_id, generate_subscripts(tokens, 1)::INT AS ordinal,
       unnest(tokens) AS persona_id
FROM exported
WHERE len(tokens) > 1
