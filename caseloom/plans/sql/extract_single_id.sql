-- uses: listed_people
SELECT solicitud_id AS _id,
       max(nullif(ids[1], '')) FILTER (tabla = 'afectada' AND len(ids) = 1) AS afectada_id_single,
       max(nullif(ids[1], '')) FILTER (tabla = 'responsable' AND len(ids) = 1) AS responsable_id_single
FROM listed_people
WHERE seq IS NULL
GROUP BY solicitud_id
