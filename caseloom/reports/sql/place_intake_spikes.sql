WITH weeks AS (
    SELECT p.lugar.nombre AS lugar, date_trunc('week', fechaIngreso)::DATE AS week_start,
           count(*) AS requests
    FROM peticions p
    WHERE fechaIngreso IS NOT NULL AND p.lugar.nombre NOT IN ('', 'NaN', 'NaT')
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(requests), 0) / 8 FROM weeks b
               WHERE b.lugar = w.lugar AND w.week_start - b.week_start BETWEEN 7 AND 56) AS baseline
    FROM weeks w
)
SELECT * FROM compared
WHERE requests >= 2 AND requests > 3 * baseline
  AND week_start - (SELECT min(week_start) FROM weeks) >= 56
