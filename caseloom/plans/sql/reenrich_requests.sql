-- uses: request_labels
SELECT n._id, n.usuario_id,
       coalesce(n.place, o.place)['name'] AS tipolugar,
       coalesce(n.office, o.office)['name'] AS area,
       coalesce(n.office, o.office)['above'] AS parent_area,
       coalesce(n.channel, o.channel)['name'] AS canal,
       coalesce(n.kind, o.kind)['above'] AS tipo,
       coalesce(n.kind, o.kind)['name'] AS subtipo,
       coalesce(n.state.name, o.state.name) AS estado,
       coalesce(n.author, o.author)['name'] AS usuario_carga,
       coalesce(n.author, o.author)['above'] AS area_carga,
       coalesce(n.unit, o.unit)['name'] AS complejo
FROM request_labels n
LEFT JOIN request_labels o ON o.run = 1 AND o._id = n._id
WHERE n.run = 2
