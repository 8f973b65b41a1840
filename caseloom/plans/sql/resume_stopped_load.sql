-- uses: entry_readings
WITH arrivals AS (
    SELECT _id, min(corrida) AS corrida
    FROM entry_readings
    WHERE _id NOT IN (SELECT _id FROM avances)
    GROUP BY _id
), nights AS (
    SELECT corrida, count(*) AS submitted FROM entry_readings WHERE seq IS NOT NULL GROUP BY corrida
), counted AS (
    SELECT *, (SELECT count(*) FROM arrivals a WHERE a.corrida = n.corrida) AS inserted FROM nights n
)
SELECT corrida, submitted, inserted, submitted - inserted AS overwritten,
       ((SELECT count(*) FROM avances) + sum(inserted) OVER (ORDER BY corrida))::BIGINT AS table_rows
FROM counted
