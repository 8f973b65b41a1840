WITH gaps AS (
    SELECT _id, peticion, fecha, [peticion, usuario, estado, descripcion] AS form,
           epoch_us(fecha) - lag(epoch_us(fecha)) OVER (PARTITION BY form ORDER BY fecha, _id) AS gap
    FROM avances
    WHERE peticion IS NOT NULL AND fecha IS NOT NULL
), runs AS (
    SELECT *, sum(if(gap <= 300000000, 0, 1)) OVER (PARTITION BY form ORDER BY fecha, _id) AS run
    FROM gaps
)
SELECT _id, peticion, first_value(_id) OVER w AS original_id,
       (row_number() OVER w - 1)::INT AS copy_number
FROM runs
WINDOW w AS (PARTITION BY form, run ORDER BY fecha, _id)
QUALIFY copy_number > 0
