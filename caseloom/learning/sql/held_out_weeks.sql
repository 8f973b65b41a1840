-- The columns of forecast_weekly_intake that do not depend on the model.
WITH taken AS (
    SELECT area AS area_id, date_trunc('week', fechaIngreso)::DATE AS monday
    FROM peticions
    WHERE fechaIngreso IS NOT NULL AND area IN (SELECT _id FROM areas)
), marked AS (
    SELECT *, max(monday) OVER () - 56 AS first_held FROM taken
), grid AS (
    SELECT DISTINCT area_id, first_held + 7 * unnest(range(8))::INT AS week_start
    FROM marked
    WHERE monday < first_held
)
SELECT area_id, week_start, count(*) FILTER (monday = week_start) AS actual,
       count(*) FILTER (monday = first_held - 7) AS baseline
FROM grid JOIN marked USING (area_id)
GROUP BY area_id, week_start
