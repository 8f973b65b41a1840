-- uses: first_links
WITH aged AS (
    SELECT *, CASE WHEN contains(infoDemografica.edad, 'mes') THEN 0
                   WHEN regexp_full_match(infoDemografica.edad, '[0-9]+')
                       THEN try_cast(infoDemografica.edad AS INT) END AS years
    FROM personaafectadas
)
SELECT p._id, l.solicitud_id, t.nombre AS tipoidentificacion,
       if(t._id IS NULL, NULL, g.nombre) AS genero,
       CASE WHEN years <= 17 THEN 'Menor de 18' WHEN years <= 25 THEN 'De 18 a 25'
            WHEN years <= 50 THEN 'De 26 a 50' WHEN years > 50 THEN 'Mayores a 51'
            ELSE 'Sin completar' END AS rango_etario,
       CASE WHEN years <= 6 THEN 'Menor de 6' WHEN years <= 12 THEN 'De 7 a 12'
            WHEN years <= 18 THEN 'De 13 a 18' WHEN years <= 25 THEN 'De 19 a 25'
            ELSE rango_etario END AS rango_etario_infantil
FROM aged p
LEFT JOIN first_links l ON l.tabla = 'afectada' AND l._id = p._id
LEFT JOIN catalogos t ON t.coleccion = 'tipoidentificacions' AND t._id = p.tipoIdentificacionId
LEFT JOIN catalogos g ON g.coleccion = 'generos' AND g._id = p.infoDemografica.generoId
