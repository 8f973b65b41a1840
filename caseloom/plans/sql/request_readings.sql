-- Every reading of a request as a document. The full reading has no seq.
-- uses: dated_documents
SELECT * FROM peticions
UNION ALL BY NAME
SELECT seq, corrida, _id, try_cast(doc ->> 'numero' AS BIGINT) AS numero,
       doc ->> 'caratula' AS caratula, doc ->> 'fecha' AS fecha, doc ->> 'hora' AS hora,
       fechaIngreso, fechaUltimoAvance, doc ->> 'urgencia' AS urgencia, doc ->> 'estado' AS estado,
       doc ->> 'area' AS area, doc ->> 'canal' AS canal, doc ->> 'tipo' AS tipo,
       doc ->> 'solicitante' AS solicitante, doc ->> 'usuario' AS usuario,
       from_json(doc -> 'lugar', '{"tipo":"VARCHAR","nombre":"VARCHAR","detalle":"VARCHAR"}') AS lugar,
       from_json(doc -> 'afectadas', '["VARCHAR"]') AS afectadas,
       from_json(doc -> 'responsables', '["VARCHAR"]') AS responsables,
       metadatos, createdAt, updatedAt
FROM dated_documents
WHERE coleccion = 'peticions'
