-- Every request keeps taking the smallest label among its neighbours until none is smaller.
WITH RECURSIVE named AS (
    SELECT n._id, 'affected' AS role, person
    FROM (SELECT _id, unnest(afectadas) AS person FROM peticions) n
    JOIN personaafectadas p ON p._id = person
    UNION
    SELECT n._id, 'responsible', person
    FROM (SELECT _id, unnest(responsables) AS person FROM peticions) n
    JOIN personaresponsables p ON p._id = person
), stars AS (
    SELECT _id, min(_id) OVER (PARTITION BY role, person) AS centre FROM named
), links AS MATERIALIZED (
    SELECT _id AS one, centre AS other FROM stars UNION SELECT centre, _id FROM stars
), spread(_id, cluster_id) USING KEY (_id) AS (
    SELECT _id, _id FROM peticions
    UNION ALL
    SELECT l.other, min(s.cluster_id)
    FROM spread s
    JOIN links l ON l.one = s._id
    JOIN recurring.spread held ON held._id = l.other AND s.cluster_id < held.cluster_id
    GROUP BY l.other
)
SELECT _id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM spread
