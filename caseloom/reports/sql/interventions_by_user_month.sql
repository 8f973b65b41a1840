-- uses: interventions_mart
WITH months AS (
    SELECT date_trunc('month', fecha)::DATE AS month_start, id_usuario, nombre_usuario,
           count(*) FILTER (tipo_intervencion = 'Carga') AS cargas,
           count(*) FILTER (tipo_intervencion = 'Informe') AS informes,
           count(*) FILTER (tipo_intervencion = 'Reiteratorio') AS reiteratorios,
           count(DISTINCT id_solicitud) AS requests, count(*) AS n
    FROM interventions_mart
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (n), n / sum(n) OVER (PARTITION BY month_start) AS share,
       (SELECT 1 + count(*) FROM months o WHERE o.month_start = m.month_start AND o.n > m.n)::INT
           AS month_rank
FROM months m
