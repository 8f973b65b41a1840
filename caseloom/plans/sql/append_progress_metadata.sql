-- uses: read_attributes
SELECT owner_id AS avance_id, tipo AS tipometadato_id, detalle, fecha
FROM (SELECT *, unnest(range(copies)) FROM read_attributes WHERE origin = 'avances')
