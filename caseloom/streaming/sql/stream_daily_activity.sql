SELECT a.fecha::DATE AS calendar_day, u.area AS area_id, count(*) AS entries,
       sum(coalesce(len(a.metadatos), 0))::BIGINT AS elements,
       min(a.fecha) AS first_at, max(a.fecha) AS last_at
FROM avances a LEFT JOIN usuarios u ON u._id = a.usuario
WHERE a.fecha IS NOT NULL
GROUP BY ALL
