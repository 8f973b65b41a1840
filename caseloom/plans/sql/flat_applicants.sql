-- Every reading of an applicant as a table row.
-- uses: dated_documents
WITH lifted AS (
    SELECT NULL::BIGINT AS seq, _id, updatedAt, createdAt, caracter, caracterId AS caracterid,
           tipoIdentificacion AS tipoidentificacion, tipoIdentificacionId AS tipoidentificacionid,
           identificacion, entidadJuridicaId AS entidadjuridicaid, __t AS tiposolicitante
    FROM solicitantes
    UNION ALL
    SELECT seq, _id, updatedAt, createdAt, doc ->> 'caracter', doc ->> 'caracterId',
           doc ->> 'tipoIdentificacion', doc ->> 'tipoIdentificacionId', doc ->> 'identificacion',
           doc ->> 'entidadJuridicaId', doc ->> '__t'
    FROM dated_documents
    WHERE coleccion = 'solicitantes'
)
SELECT seq, _id, nullif(nullif(COLUMNS(* EXCLUDE (seq, _id, updatedAt, createdAt)), 'NaN'), 'NaT'),
       updatedAt AS mongo_updated_at, createdAt AS mongo_created_at
FROM lifted
