-- uses: area_ancestors
WITH roots AS (
    SELECT a._id FROM areas a ANTI JOIN areas p ON p._id = a.parent
), rooted AS (
    SELECT u._id, max(r._id) AS root_id, (count(*) - 1)::INT AS depth
    FROM area_ancestors u LEFT JOIN roots r ON r._id = u.ancestor
    GROUP BY u._id
    HAVING root_id IS NOT NULL
), first_visits AS (
    SELECT ancestor AS _id, min(_id) AS visit FROM area_ancestors GROUP BY ancestor
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY visit, depth) AS load_order
    FROM rooted JOIN first_visits USING (_id)
)
SELECT _id, root_id, depth, load_order FROM areas LEFT JOIN numbered USING (_id)
