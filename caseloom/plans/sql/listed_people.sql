-- The non-null ids that each reading of a request lists, by the table they belong to.
-- uses: request_readings
SELECT 'afectada' AS tabla, _id AS solicitud_id, seq,
       list_filter(afectadas, lambda x: x IS NOT NULL) AS ids
FROM request_readings
UNION ALL
SELECT 'responsable', _id, seq, list_filter(responsables, lambda x: x IS NOT NULL)
FROM request_readings
