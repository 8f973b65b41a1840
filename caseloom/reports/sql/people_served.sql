-- The exact counts that approx_people_served estimates.
WITH mentions AS (
    SELECT area AS area_id, date_trunc('month', fechaIngreso)::DATE AS month_start,
           unnest(afectadas) AS person
    FROM peticions
    WHERE fechaIngreso IS NOT NULL
)
SELECT CASE grouping(area_id, month_start) WHEN 0 THEN 'area_month' WHEN 1 THEN 'area'
            ELSE 'total' END AS grain,
       area_id, month_start, count(*) AS mentions, count(DISTINCT person) AS people
FROM mentions
WHERE person <> ''
GROUP BY ROLLUP (area_id, month_start)
HAVING count(*) > 0
