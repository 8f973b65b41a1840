-- uses: identity_papers
WITH RECURSIVE addresses AS (
    SELECT _id, list_transform([nombre, apellido, domicilio.localidad, domicilio.direccion],
                               lambda part: lower(trim(coalesce(part, ''), ' '))) AS parts
    FROM personaafectadas
    WHERE NOT list_has_any(parts, ['', 'nn', 'nan', 's/n'])
), matches AS MATERIALIZED (
    SELECT a._id AS one, b._id AS other FROM identity_papers a JOIN identity_papers b USING (kind, digits)
    UNION
    SELECT a._id, b._id FROM addresses a JOIN addresses b USING (parts)
), reached(_id, other) AS (
    SELECT _id, _id FROM personaafectadas
    UNION
    SELECT r._id, m.other FROM reached r JOIN matches m ON m.one = r.other
)
SELECT _id, min(other) AS human_id, count(*) AS records FROM reached GROUP BY _id
