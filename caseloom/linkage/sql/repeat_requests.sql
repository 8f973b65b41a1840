-- uses: identity_papers
WITH matters AS (
    SELECT r._id, r.tipo, r.fechaIngreso AS taken, p.kind, p.digits
    FROM (SELECT _id, tipo, fechaIngreso, unnest(afectadas) AS person FROM peticions) r
    JOIN identity_papers p ON p._id = r.person
), pairs AS (
    SELECT DISTINCT a._id, a.taken, b._id AS earlier_id, b.taken AS earlier
    FROM matters a JOIN matters b USING (tipo, kind, digits)
    WHERE b.taken < a.taken AND b.taken >= a.taken - INTERVAL 365 DAY
)
SELECT _id, last(earlier_id ORDER BY earlier, earlier_id) AS previous_id,
       (taken::DATE - max(earlier)::DATE)::INT AS days_since, count(*) AS predecessors
FROM pairs
GROUP BY _id, taken
