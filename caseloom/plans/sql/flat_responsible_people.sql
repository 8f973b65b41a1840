-- Every reading of a responsible person as a table row.
-- uses: dated_documents
WITH lifted AS (
    SELECT NULL::BIGINT AS seq, _id, tipoIdentificacion AS tipoidentificacion, identificacion,
           enActividad, enServicio, agrupamiento, nombre, apellido, updatedAt, createdAt
    FROM personaresponsables
    UNION ALL
    SELECT seq, _id, doc ->> 'tipoIdentificacion', doc ->> 'identificacion',
           try_cast(doc ->> 'enActividad' AS BOOLEAN), try_cast(doc ->> 'enServicio' AS BOOLEAN),
           doc ->> 'agrupamiento', doc ->> 'nombre', doc ->> 'apellido', updatedAt, createdAt
    FROM dated_documents
    WHERE coleccion = 'personaresponsables'
)
SELECT seq, _id, nullif(nullif(COLUMNS(['tipoidentificacion', 'identificacion']), 'NaN'), 'NaT'),
       enActividad AS enactividad, enServicio AS enservicio,
       nullif(nullif(agrupamiento, 'NaN'), 'NaT') AS agrupamiento_id,
       updatedAt AS mongo_updated_at, createdAt AS mongo_created_at,
       nullif(nullif(COLUMNS(['nombre', 'apellido']), 'NaN'), 'NaT')
FROM lifted
