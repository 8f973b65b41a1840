-- uses: entry_ages
WITH waits AS (
    SELECT area AS area_id, urgencia, (SELECT min(age) FROM entry_ages WHERE peticion = p._id) AS wait
    FROM peticions p
    WHERE fechaIngreso IS NOT NULL
), gathered AS (
    SELECT area_id, urgencia, count(*) AS requests, count(wait) AS answered,
           count(*) FILTER (wait <= 172800) AS within_48h, list(wait ORDER BY wait NULLS LAST) AS ranked
    FROM waits
    GROUP BY area_id, urgencia
)
SELECT * EXCLUDE (ranked), ranked[(answered + 1) // 2] AS median_seconds,
       ranked[(9 * answered + 9) // 10] AS p90_seconds
FROM gathered
