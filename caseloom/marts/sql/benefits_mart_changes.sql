-- uses: benefit_states
WITH earlier AS (SELECT * EXCLUDE (state) FROM benefit_states WHERE state = 'before'),
     later AS (SELECT * EXCLUDE (state) FROM benefit_states WHERE state = 'after')
SELECT coalesce(a.solicitud_id, b.solicitud_id) AS solicitud_id, coalesce(a.pedido, b.pedido) AS pedido,
       CASE WHEN b.solicitud_id IS NULL THEN 'added' WHEN a.solicitud_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       a.tipo_resultado, a.resultado, a.fecha_acta, a.fecha_spb, a.numero_acta,
       b.resultado AS previous_resultado
FROM (FROM earlier EXCEPT FROM later) b
FULL JOIN (FROM later EXCEPT FROM earlier) a
    ON a.solicitud_id = b.solicitud_id AND a.pedido IS NOT DISTINCT FROM b.pedido
