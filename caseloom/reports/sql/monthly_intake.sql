WITH counts AS (
    SELECT a.nombre AS area, c.nombre AS canal, date_trunc('month', fechaIngreso)::DATE AS month_start,
           count(*) AS requests
    FROM peticions p
    LEFT JOIN areas a ON a._id = p.area
    LEFT JOIN catalogos c ON c.coleccion = 'canals' AND c._id = p.canal
    WHERE fechaIngreso IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT area, canal,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts
    GROUP BY area, canal
), filled AS (
    SELECT area, canal, month_start, coalesce(max(requests), 0) AS requests
    FROM (FROM counts UNION ALL BY NAME FROM calendar)
    GROUP BY ALL
)
SELECT *,
       (sum(requests) OVER (PARTITION BY area, canal, year(month_start) ORDER BY month_start))::BIGINT
           AS year_to_date,
       (requests - lag(requests, 12) OVER w) / nullif(lag(requests, 12) OVER w, 0) AS yearly_change
FROM filled
WINDOW w AS (PARTITION BY area, canal ORDER BY month_start)
