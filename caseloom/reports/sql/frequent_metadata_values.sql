-- uses: entry_attributes
SELECT tipo, detalle, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY tipo))::BIGINT AS type_total
FROM entry_attributes
WHERE tipo IS NOT NULL AND detalle IS NOT NULL
GROUP BY tipo, detalle
QUALIFY 50 * occurrences >= type_total
