WITH passes AS (
    SELECT a._id, a.peticion, a.fecha, u.area AS from_area_id,
           lead(u.area) OVER (PARTITION BY a.peticion ORDER BY a.fecha, a._id) AS to_area_id
    FROM avances a JOIN usuarios u ON u._id = a.usuario
    WHERE a.peticion IS NOT NULL AND a.fecha IS NOT NULL AND u.area IS NOT NULL
    QUALIFY from_area_id <> to_area_id
), followed AS (
    SELECT *, lead(to_area_id) OVER (PARTITION BY peticion ORDER BY fecha, _id) AS then_to FROM passes
)
SELECT from_area_id, to_area_id, count(*) AS handoffs, count(DISTINCT peticion) AS requests,
       count(*) FILTER (then_to = from_area_id) AS bounced
FROM followed
GROUP BY ALL
