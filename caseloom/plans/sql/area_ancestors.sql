-- Each area with itself and every area that following `parent` leads to.
WITH RECURSIVE up(_id, ancestor) AS (
    SELECT _id, _id FROM areas
    UNION
    SELECT up._id, p._id FROM up JOIN areas a ON a._id = up.ancestor JOIN areas p ON p._id = a.parent
)
SELECT * FROM up
