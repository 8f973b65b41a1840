-- uses: benefits_mart
WITH spans AS (
    SELECT pedido, unnest(['intake_to_acta', 'acta_to_spb', 'intake_to_spb']) AS stage,
           unnest([fecha_acta - fechaIngreso::DATE, fecha_spb - fecha_acta,
                   fecha_spb - fechaIngreso::DATE]) AS span
    FROM benefits_mart b JOIN peticions p ON p._id = b.solicitud_id
), gathered AS (
    SELECT pedido, stage, count(*) - count(span) AS undated, count(*) FILTER (span < 0) AS reversed,
           count(*) FILTER (span >= 0) AS measured, avg(span) FILTER (span >= 0) AS mean_days,
           list(span::INT ORDER BY span) FILTER (span >= 0) AS ranked
    FROM spans
    GROUP BY pedido, stage
)
SELECT * EXCLUDE (ranked), ranked[(measured + 1) // 2] AS median_days,
       ranked[(9 * measured + 9) // 10] AS p90_days
FROM gathered
