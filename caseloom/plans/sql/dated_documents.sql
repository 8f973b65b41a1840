-- The usable documents of later nights, with their top-level timestamps and attributes read.
-- uses: readings, instants
SELECT seq, corrida, coleccion, copies, _id, plain AS doc,
       (SELECT instant FROM instants WHERE text = (plain ->> 'fecha')) AS fecha,
       (SELECT instant FROM instants WHERE text = (plain ->> 'fechaIngreso')) AS fechaIngreso,
       (SELECT instant FROM instants WHERE text = (plain ->> 'fechaUltimoAvance')) AS fechaUltimoAvance,
       (SELECT instant FROM instants WHERE text = (plain ->> 'createdAt')) AS createdAt,
       (SELECT instant FROM instants WHERE text = (plain ->> 'updatedAt')) AS updatedAt,
       from_json(plain -> 'metadatos',
                 '[{"_id":"VARCHAR","tipo":"VARCHAR","detalle":"VARCHAR","fecha":"VARCHAR"}]') AS metadatos
FROM readings
WHERE verdict = 'accepted'
