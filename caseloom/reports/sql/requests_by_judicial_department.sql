SELECT trim(split_part(c.nombre, '-', 2), ' ') AS departamento_judicial,
       year(p.fechaIngreso)::INT AS intake_year, count(*) AS requests,
       count(DISTINCT s._id) AS applicants, count(DISTINCT c._id) AS entities
FROM peticions p
JOIN solicitantes s ON s._id = p.solicitante
JOIN catalogos c ON c.coleccion = 'entidadjuridicas' AND c._id = s.entidadJuridicaId
GROUP BY ALL
