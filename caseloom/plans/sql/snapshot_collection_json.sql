WITH listed AS (
    SELECT *, unnest(if(len(metadatos) > 0, range(1, len(metadatos) + 1), [0])) AS n FROM avances
)
SELECT _id, peticion, usuario, estado, fecha, descripcion, len(metadatos)::INT AS elements,
       n::INT AS ordinal, metadatos[n]._id AS element_id, metadatos[n].tipo AS tipo,
       metadatos[n].detalle AS detalle, metadatos[n].fecha AS element_fecha
FROM listed
