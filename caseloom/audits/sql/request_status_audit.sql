WITH latest AS (
    SELECT * FROM avances
    WHERE fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY peticion ORDER BY fecha DESC, _id DESC) = 1
)
SELECT p._id, a._id AS avance_id, p.estado AS stored_estado, a.estado AS entry_estado,
       p.fechaUltimoAvance AS stored_fecha, a.fecha AS entry_fecha,
       p.estado IS DISTINCT FROM a.estado AS state_differs,
       p.fechaUltimoAvance IS DISTINCT FROM a.fecha AS date_differs
FROM peticions p JOIN latest a ON a.peticion = p._id
WHERE state_differs OR date_differs
