-- Every request is judged on every day by its latest entry up to that day.
-- uses: entry_states
WITH request_days AS (
    SELECT _id, area AS area_id, fechaIngreso::DATE AS intake,
           unnest(generate_series(fechaIngreso::DATE, (SELECT max(fechaIngreso)::DATE FROM peticions),
                                  INTERVAL 1 DAY))::DATE AS calendar_day
    FROM peticions
), day_ends AS (
    SELECT peticion, fecha::DATE AS day, last(closes ORDER BY fecha, _id) AS closed
    FROM entry_states
    GROUP BY ALL
)
SELECT area_id, calendar_day, count(*) FILTER (intake = calendar_day) AS received,
       count(*) FILTER (closed IS NOT TRUE) AS open_requests
FROM request_days r
ASOF LEFT JOIN day_ends e ON e.peticion = r._id AND r.calendar_day >= e.day
GROUP BY area_id, calendar_day
