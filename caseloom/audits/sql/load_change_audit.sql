-- uses: guard_steps
SELECT coleccion, corrida, count(*) AS submitted,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'blocked') AS blocked,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'advanced') AS advanced,
       count(*) FILTER (outcome = 'rolled_back') AS rolled_back
FROM guard_steps
WHERE corrida IS NOT NULL
GROUP BY coleccion, corrida
