-- Each entry at or after its request's intake, with the whole seconds since then.
SELECT a.peticion, a.estado, (epoch_us(a.fecha) - epoch_us(p.fechaIngreso)) // 1000000 AS age
FROM avances a JOIN peticions p ON p._id = a.peticion
WHERE a.fecha >= p.fechaIngreso
