-- Every reading of a progress entry as a table row.
-- uses: entry_readings
SELECT seq, _id, nullif(nullif(estado, 'NaN'), 'NaT') AS estado, fecha,
       nullif(nullif(usuario, 'NaN'), 'NaT') AS usuario_id,
       nullif(nullif(peticion, 'NaN'), 'NaT') AS solicitud_id,
       nullif(nullif(descripcion, 'NaN'), 'NaT') AS descripcion,
       coalesce(len(metadatos), 0)::VARCHAR AS cantidad_metadatos
FROM entry_readings
