-- uses: readings
SELECT coleccion, corrida, sum(copies)::BIGINT AS delivered, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       count(*) FILTER (verdict IN ('keyless', 'unknown_collection')) AS rejected,
       count(*) FILTER (verdict = 'accepted') AS staged,
       count(DISTINCT _id) FILTER (verdict = 'accepted') AS distinct_ids
FROM readings
GROUP BY coleccion, corrida
