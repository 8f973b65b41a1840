-- The version guard applied to each document's readings one by one: the outcome of every step and
-- the reading that is stored after it.
-- uses: dated_documents
WITH RECURSIVE stamps AS (
    SELECT 'peticions' AS coleccion, _id, updatedAt, NULL::BIGINT AS seq, NULL::DATE AS corrida
    FROM peticions
    UNION ALL SELECT 'personaafectadas', _id, updatedAt, NULL, NULL FROM personaafectadas
    UNION ALL SELECT 'personaresponsables', _id, updatedAt, NULL, NULL FROM personaresponsables
    UNION ALL SELECT 'solicitantes', _id, updatedAt, NULL, NULL FROM solicitantes
    UNION ALL SELECT coleccion, _id, updatedAt, seq, corrida FROM dated_documents
    WHERE coleccion <> 'avances'
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY coleccion, _id ORDER BY seq NULLS FIRST) AS step
    FROM stamps
), steps AS (
    SELECT coleccion, _id, step, corrida, 'inserted' AS outcome, updatedAt AS stamp, seq AS stored_seq
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT n.coleccion, n._id, n.step, n.corrida,
           CASE WHEN n.updatedAt = s.stamp THEN 'unchanged' WHEN n.updatedAt > s.stamp THEN 'advanced'
                WHEN n.updatedAt < s.stamp THEN 'rolled_back' ELSE 'blocked' END,
           if(n.updatedAt <> s.stamp, n.updatedAt, s.stamp),
           if(n.updatedAt <> s.stamp, n.seq, s.stored_seq)
    FROM steps s
    JOIN numbered n ON n.coleccion = s.coleccion AND n._id = s._id AND n.step = s.step + 1
)
SELECT *, step = max(step) OVER (PARTITION BY coleccion, _id) AS is_last FROM steps
