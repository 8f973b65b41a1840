SELECT a._id AS avance_id, p._id AS solicitud_id, p.area AS area_id, a.usuario AS usuario_id,
       (epoch_us(a.fecha) - epoch_us(p.fechaIngreso)) // 1000000 AS wait_seconds
FROM avances a JOIN peticions p ON p._id = a.peticion
WHERE lower(p.urgencia) = 'alta'
  AND a.fecha BETWEEN p.fechaIngreso AND p.fechaIngreso + INTERVAL 48 HOUR
