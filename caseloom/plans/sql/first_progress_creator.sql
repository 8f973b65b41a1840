-- uses: extract_requests, enrich_requests
SELECT _id, r.usuario_id AS recorded_usuario_id, e.usuario_id
FROM extract_requests r JOIN enrich_requests e USING (_id)
