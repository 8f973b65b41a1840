WITH named AS (
    SELECT (SELECT max(complejo) FROM unidades u WHERE u.nombre = p.lugar.nombre) AS complejo,
           year(fechaIngreso)::INT AS intake_year, c.nombre AS subtipo
    FROM peticions p JOIN catalogos c ON c.coleccion = 'tipopeticions' AND c._id = p.tipo
), counts AS (
    SELECT *, count(*) AS requests FROM named WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT complejo, intake_year, (row_number() OVER (w ORDER BY requests DESC, subtipo))::INT AS ranking,
       subtipo, requests, requests / sum(requests) OVER w AS share
FROM counts
WINDOW w AS (PARTITION BY complejo, intake_year)
QUALIFY ranking <= 5
