-- The requests that the interventions mart follows.
-- uses: enrich_requests
SELECT e._id, e.usuario_id, p.fechaIngreso, e.tipo, e.subtipo
FROM enrich_requests e JOIN peticions p USING (_id)
WHERE e.area = 'Dirección de Población en Contexto de Encierro y Derechos Humanos'
  AND p.fechaIngreso >= DATE '2023-05-02'
