-- uses: extract_requests, enrich_affected_people
WITH failed(campo, text) AS (
    SELECT 'fecha', p.fecha FROM peticions p JOIN extract_requests e USING (_id) WHERE e.fecha IS NULL
    UNION ALL
    SELECT 'hora', p.hora FROM peticions p JOIN extract_requests e USING (_id) WHERE e.hora IS NULL
    UNION ALL
    SELECT 'infoDemografica.edad', infoDemografica.edad
    FROM personaafectadas JOIN enrich_affected_people USING (_id)
    WHERE rango_etario = 'Sin completar'
)
SELECT campo, regexp_replace(text, '[0-9]', '9', 'g') AS pattern, count(*) AS occurrences,
       min(text) AS example
FROM failed
WHERE text IS NOT NULL
GROUP BY ALL
