-- uses: enrich_affected_people
WITH people AS (
    SELECT e.rango_etario, e.genero, a.nombre AS area, year(p.fechaIngreso)::INT AS intake_year, p._id
    FROM enrich_affected_people e
    JOIN peticions p ON p._id = e.solicitud_id
    LEFT JOIN areas a ON a._id = p.area
)
SELECT grouping(rango_etario, genero, area, intake_year)::INT AS rolled_up,
       rango_etario, genero, area, intake_year, count(*) AS people, count(DISTINCT _id) AS requests
FROM people
GROUP BY CUBE (rango_etario, genero, area, intake_year)
HAVING count(*) > 0
