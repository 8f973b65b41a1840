-- uses: merged_attributes
SELECT _id, first_owner AS avance_id, tipometadato_id, detalle, fecha
FROM merged_attributes
WHERE origin = 'avances'
