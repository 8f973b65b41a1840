-- uses: deleted_documents, load_requests, load_progress, load_applicants, relink_people
-- uses: merged_attributes
WITH gone AS (
    SELECT coalesce(list(_id) FILTER (coleccion = 'peticions'), []) AS requests,
           coalesce(list(_id) FILTER (coleccion = 'avances'), []) AS entries,
           coalesce(list(_id) FILTER (coleccion = 'personaafectadas'), []) AS affected,
           coalesce(list(_id) FILTER (coleccion = 'personaresponsables'), []) AS responsible,
           coalesce(list(_id) FILTER (coleccion = 'solicitantes'), []) AS applicants
    FROM deleted_documents
), staying AS (
    SELECT 'solicitudes' AS tabla, _id, solicitante_id, afectadas_ids, responsables_ids
    FROM load_requests, gone WHERE _id NOT IN requests
    UNION ALL BY NAME
    SELECT 'avances' AS tabla, _id, solicitud_id FROM load_progress, gone WHERE _id NOT IN entries
    UNION ALL BY NAME
    SELECT 'solicitante' AS tabla, _id FROM load_applicants, gone WHERE _id NOT IN applicants
    UNION ALL BY NAME
    SELECT tabla, _id, solicitud_id
    FROM relink_people, gone
    WHERE NOT list_contains(if(tabla = 'afectada', affected, responsible), _id)
    UNION ALL BY NAME
    SELECT 'solicitudmetadatos' AS tabla, _id, first_owner AS solicitud_id
    FROM merged_attributes, gone WHERE origin = 'peticions' AND first_owner NOT IN requests
    UNION ALL BY NAME
    SELECT 'metadatos' AS tabla, _id, first_owner AS avance_id
    FROM merged_attributes, gone WHERE origin = 'avances' AND first_owner NOT IN entries
), lists AS (
    SELECT *,
           [one FOR one IN string_split(afectadas_ids, ',') IF NOT list_contains(affected, one)] AS a,
           [one FOR one IN string_split(responsables_ids, ',')
                IF NOT list_contains(responsible, one)] AS r
    FROM staying, gone
)
SELECT tabla, _id, if(solicitud_id IN requests, NULL, solicitud_id) AS solicitud_id, avance_id,
       if(solicitante_id IN applicants, NULL, solicitante_id) AS solicitante_id,
       if(len(a) = 0, '', list_aggregate(a, 'string_agg', ',')) AS afectadas_ids,
       if(len(r) = 0, '', list_aggregate(r, 'string_agg', ',')) AS responsables_ids
FROM lists
