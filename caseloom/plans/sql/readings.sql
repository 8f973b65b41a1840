-- Each distinct reading. `object` is its text if that is one JSON object, and `plain` the same
-- with wrapped ids unwrapped.
WITH checked AS (
    SELECT seq, corrida, coleccion, count(*) AS copies,
           CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS object
    FROM relecturas
    GROUP BY seq, corrida, coleccion, doc
), unwrapped AS (
    SELECT *, regexp_replace(object, '\{\s*"\$oid"\s*:\s*("[^"]*")\s*\}', '\1', 'g') AS plain
    FROM checked
)
SELECT *, plain ->> '_id' AS _id,
       CASE WHEN object IS NULL THEN 'unreadable'
            WHEN (plain ->> '_id') IS NULL THEN 'keyless'
            WHEN coleccion IN ('peticions', 'avances', 'personaafectadas', 'personaresponsables',
                               'solicitantes') THEN 'accepted'
            ELSE 'unknown_collection' END AS verdict
FROM unwrapped
