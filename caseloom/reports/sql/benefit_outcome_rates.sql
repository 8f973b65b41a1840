-- uses: benefits_mart
WITH counts AS (
    SELECT year(p.fechaIngreso)::INT AS intake_year, pedido, resultado, count(*) AS benefits
    FROM benefits_mart b JOIN peticions p ON p._id = b.solicitud_id
    GROUP BY ALL
)
SELECT *, benefits / sum(benefits) OVER w AS share,
       if(resultado IS NULL, NULL, benefits / sum(benefits) FILTER (resultado IS NOT NULL) OVER w)
           AS share_of_answered
FROM counts
WINDOW w AS (PARTITION BY intake_year, pedido)
