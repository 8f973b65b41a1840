-- The affected people who have a kind of paper and a number.
SELECT _id, tipoIdentificacionId AS kind,
       ltrim(regexp_replace(identificacion, '[^0-9]', '', 'g'), '0') AS digits
FROM personaafectadas
WHERE kind IS NOT NULL AND digits <> ''
