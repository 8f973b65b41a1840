-- uses: request_labels
SELECT _id, usuario_id, place.name AS tipolugar, office.name AS area, office.above AS parent_area,
       channel.name AS canal, kind.above AS tipo, kind.name AS subtipo, state.name AS estado,
       author.name AS usuario_carga, author.above AS area_carga, unit.name AS complejo
FROM request_labels
WHERE run = 1
