WITH gaps AS (
    SELECT _id, usuario, peticion, fecha,
           epoch_us(fecha) - lag(epoch_us(fecha)) OVER (PARTITION BY usuario ORDER BY fecha, _id) AS gap
    FROM avances
    WHERE usuario IS NOT NULL AND fecha IS NOT NULL
), sessions AS (
    SELECT *, sum(if(gap <= 1800000000, 0, 1)) OVER (PARTITION BY usuario ORDER BY fecha, _id) AS n
    FROM gaps
)
SELECT usuario, min(fecha) AS session_start, max(fecha) AS session_end, count(*) AS entries,
       count(DISTINCT peticion) AS requests
FROM sessions
GROUP BY usuario, n
