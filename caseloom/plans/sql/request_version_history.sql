-- uses: request_readings
WITH starts AS (
    SELECT *
    FROM request_readings
    QUALIFY [estado, area, tipo] IS DISTINCT FROM
            lag([estado, area, tipo]) OVER (PARTITION BY _id ORDER BY seq NULLS FIRST)
)
SELECT _id, (row_number() OVER w)::INT AS version_number, estado AS estado_id, area AS area_id,
       tipo AS subtipo_id, corrida AS valid_from, lead(corrida) OVER w AS valid_to,
       lead(_id) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY _id ORDER BY seq NULLS FIRST)
