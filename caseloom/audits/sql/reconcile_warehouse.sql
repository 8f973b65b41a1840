-- uses: load_requests, flat_requests
WITH last_read AS (
    SELECT * FROM flat_requests
    WHERE seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY seq DESC) = 1
), pairs AS (
    SELECT s._id, to_json(s) AS kept, to_json(l) AS latest,
           CASE WHEN s.mongo_updated_at IS NULL THEN 'stored_stamp_null'
                WHEN l.mongo_updated_at IS NULL THEN 'source_stamp_null'
                ELSE 'same_stamp' END AS reason,
           unnest(['estado_id', 'area_id', 'canal_id', 'subtipo_id', 'usuario_id', 'urgencia',
                   'lugar', 'afectadas_ids', 'responsables_ids']) AS campo
    FROM load_requests s JOIN last_read l ON l._id = s._id
)
SELECT _id, campo, kept ->> campo AS stored_value, latest ->> campo AS source_value, reason
FROM pairs
WHERE stored_value IS DISTINCT FROM source_value
