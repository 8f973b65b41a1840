SELECT _id, cuil, area, nombre, apellido FROM usuarios
