-- Every reading of a request as a table row.
-- uses: request_readings, instants
WITH joined AS (
    SELECT *,
           coalesce(list_aggregate(afectadas, 'string_agg', ','), '') AS affected,
           coalesce(list_aggregate(responsables, 'string_agg', ','), '') AS responsible,
           regexp_extract(hora, '^[\s\pZ]*(\d\d?):(\d\d?)(?::(\d\d?))?[\s\pZ]*$', ['h', 'm', 's']) AS t
    FROM request_readings
)
SELECT seq, _id, numero,
       nullif(nullif(caratula, 'NaN'), 'NaT') AS caratula,
       (SELECT instant FROM instants WHERE text = joined.fecha) AS fecha,
       CASE WHEN try_cast(t.h AS INT) < 24 AND try_cast(t.m AS INT) < 60 AND ('0' || t.s)::INT < 60
            THEN lpad(t.h, 2, '0') || ':' || lpad(t.m, 2, '0') || ':' || lpad(t.s, 2, '0') END AS hora,
       fechaIngreso AS fechaingreso,
       nullif(nullif(estado, 'NaN'), 'NaT') AS estado_id,
       fechaUltimoAvance AS fechaultimoavance,
       nullif(nullif(joined.lugar.nombre, 'NaN'), 'NaT') AS lugar,
       nullif(nullif(area, 'NaN'), 'NaT') AS area_id,
       nullif(nullif(canal, 'NaN'), 'NaT') AS canal_id,
       nullif(nullif(urgencia, 'NaN'), 'NaT') AS urgencia,
       nullif(nullif(tipo, 'NaN'), 'NaT') AS subtipo_id,
       nullif(nullif(joined.lugar.detalle, 'NaN'), 'NaT') AS lugar_detalle,
       nullif(nullif(joined.lugar.tipo, 'NaN'), 'NaT') AS tipolugar_id,
       nullif(nullif(affected, 'NaN'), 'NaT') AS afectadas_ids,
       nullif(nullif(responsible, 'NaN'), 'NaT') AS responsables_ids,
       nullif(nullif(solicitante, 'NaN'), 'NaT') AS solicitante_id,
       nullif(nullif(usuario, 'NaN'), 'NaT') AS usuario_id,
       updatedAt AS mongo_updated_at, createdAt AS mongo_created_at
FROM joined
