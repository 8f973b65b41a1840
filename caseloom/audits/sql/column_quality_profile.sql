WITH fields AS (
    SELECT unnest(['identificacion', 'nombre', 'apellido', 'provincia', 'localidad', 'direccion',
                   'edad', 'nacionalidad', 'ocupacion']) AS campo, unnest(range(9)) AS n
), cells AS (
    SELECT _id, unnest(range(9)) AS n,
           unnest([identificacion, nombre, apellido, domicilio.provincia, domicilio.localidad,
                   domicilio.direccion, infoDemografica.edad, infoDemografica.nacionalidad,
                   infoDemografica.ocupacion]) AS text
    FROM personaafectadas
), judged AS (
    SELECT *, regexp_full_match(text, ' *') AS is_blank, text IN ('NaN', 'NaT') AS is_nan,
           if(is_blank OR is_nan, NULL, text) AS filled, count(*) OVER (PARTITION BY n, text) AS uses
    FROM fields LEFT JOIN cells USING (n)
)
SELECT campo, count(_id) - count(text) AS null_values, count(*) FILTER (is_blank) AS blank_values,
       count(*) FILTER (is_nan) AS nan_values, count(filled) AS filled_values,
       count(DISTINCT filled) AS distinct_values, max(length(filled))::INT AS max_length,
       first(filled ORDER BY uses DESC, filled) FILTER (filled IS NOT NULL) AS top_value,
       max(uses) FILTER (filled IS NOT NULL) AS top_count
FROM judged
GROUP BY campo
