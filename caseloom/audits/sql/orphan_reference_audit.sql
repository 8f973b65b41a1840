WITH links(origin, campo, target) AS (
    VALUES ('peticions', 'area', 'areas'), ('peticions', 'usuario', 'usuarios'),
           ('peticions', 'solicitante', 'solicitantes'), ('peticions', 'afectadas', 'personaafectadas'),
           ('peticions', 'responsables', 'personaresponsables'), ('peticions', 'estado', 'avanceestados'),
           ('peticions', 'canal', 'canals'), ('peticions', 'tipo', 'tipopeticions'),
           ('avances', 'peticion', 'peticions'), ('avances', 'usuario', 'usuarios'),
           ('avances', 'estado', 'avanceestados'), ('avances', 'metadatos.tipo', 'tipometadatos'),
           ('personaafectadas', 'tipoIdentificacionId', 'tipoidentificacions'),
           ('personaafectadas', 'infoDemografica.generoId', 'generos')
), used(origin, campo, id) AS (
    SELECT 'peticions', unnest(['area', 'usuario', 'solicitante', 'estado', 'canal', 'tipo']),
           unnest([area, usuario, solicitante, estado, canal, tipo])
    FROM peticions
    UNION ALL SELECT 'peticions', 'afectadas', unnest(afectadas) FROM peticions
    UNION ALL SELECT 'peticions', 'responsables', unnest(responsables) FROM peticions
    UNION ALL
    SELECT 'avances', unnest(['peticion', 'usuario', 'estado']), unnest([peticion, usuario, estado])
    FROM avances
    UNION ALL SELECT 'avances', 'metadatos.tipo', unnest(metadatos).tipo FROM avances
    UNION ALL
    SELECT 'personaafectadas', unnest(['tipoIdentificacionId', 'infoDemografica.generoId']),
           unnest([tipoIdentificacionId, infoDemografica.generoId])
    FROM personaafectadas
), known(target, id) AS (
    SELECT coleccion, _id FROM catalogos
    UNION SELECT 'areas', _id FROM areas
    UNION SELECT 'usuarios', _id FROM usuarios
    UNION SELECT 'solicitantes', _id FROM solicitantes
    UNION SELECT 'personaafectadas', _id FROM personaafectadas
    UNION SELECT 'personaresponsables', _id FROM personaresponsables
    UNION SELECT 'peticions', _id FROM peticions
)
SELECT l.origin, l.campo, count(u.campo) AS refs, count(u.campo) - count(u.id) AS null_refs,
       count(u.id) FILTER (k.id IS NULL) AS orphan_refs,
       count(DISTINCT u.id) FILTER (k.id IS NULL) AS distinct_orphans
FROM links l
LEFT JOIN used u ON u.origin = l.origin AND u.campo = l.campo
LEFT JOIN known k ON k.target = l.target AND k.id = u.id
GROUP BY l.origin, l.campo
