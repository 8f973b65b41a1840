WITH named AS (
    SELECT DISTINCT _id, year(fechaIngreso)::INT AS intake_year, unnest(responsables) AS person
    FROM peticions
), mentions AS (
    SELECT n.*, i.nombre AS institucion, r.enActividad,
           count(*) OVER (PARTITION BY n.person, n.intake_year) AS times
    FROM named n
    JOIN personaresponsables r ON r._id = n.person
    LEFT JOIN catalogos g ON g.coleccion = 'agrupamientos' AND g._id = r.agrupamiento
    LEFT JOIN catalogos i ON i.coleccion = 'institucions' AND i._id = g.institucion_id
)
SELECT institucion, intake_year, count(*) AS mentions, count(DISTINCT _id) AS requests,
       count(DISTINCT person) AS people, count(DISTINCT person) FILTER (times > 1) AS repeat_people,
       count(DISTINCT person) FILTER (times > 1 AND enActividad) AS repeat_people_active
FROM mentions
GROUP BY ALL
