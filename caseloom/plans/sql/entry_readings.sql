-- Every reading of a progress entry as a document. The full reading has no seq.
-- uses: dated_documents
SELECT *, 1 AS copies FROM avances
UNION ALL BY NAME
SELECT seq, corrida, copies, _id, doc ->> 'peticion' AS peticion, doc ->> 'usuario' AS usuario,
       doc ->> 'estado' AS estado, fecha, doc ->> 'descripcion' AS descripcion, metadatos
FROM dated_documents
WHERE coleccion = 'avances'
