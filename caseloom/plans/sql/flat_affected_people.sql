-- Every reading of an affected person as a table row.
-- uses: dated_documents
WITH lifted AS (
    SELECT NULL::BIGINT AS seq, _id, updatedAt, createdAt,
           tipoIdentificacionId AS tipoidentificacionid, identificacion, domicilio.provincia,
           domicilio.localidad, domicilio.direccion, infoDemografica.generoId AS generoid,
           infoDemografica.edad, infoDemografica.nacionalidad, infoDemografica.ocupacion,
           infoDemografica._id AS infodemograficaid, nombre, apellido
    FROM personaafectadas
    UNION ALL
    SELECT seq, _id, updatedAt, createdAt,
           doc ->> 'tipoIdentificacionId', doc ->> 'identificacion', doc ->> '$.domicilio.provincia',
           doc ->> '$.domicilio.localidad', doc ->> '$.domicilio.direccion',
           doc ->> '$.infoDemografica.generoId', doc ->> '$.infoDemografica.edad',
           doc ->> '$.infoDemografica.nacionalidad', doc ->> '$.infoDemografica.ocupacion',
           doc ->> '$.infoDemografica._id', doc ->> 'nombre', doc ->> 'apellido'
    FROM dated_documents
    WHERE coleccion = 'personaafectadas'
)
SELECT seq, _id, nullif(nullif(COLUMNS(* EXCLUDE (seq, _id, updatedAt, createdAt)), 'NaN'), 'NaT'),
       updatedAt AS mongo_updated_at, createdAt AS mongo_created_at
FROM lifted
