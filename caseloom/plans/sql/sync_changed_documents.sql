-- The reading that each request's row comes from, night after night.
-- uses: flat_requests
WITH RECURSIVE nights AS MATERIALIZED (
    SELECT DISTINCT seq, corrida, dense_rank() OVER (ORDER BY corrida) AS night FROM relecturas
), offered AS MATERIALIZED (
    SELECT _id, seq, mongo_updated_at AS stamp, night FROM flat_requests JOIN nights USING (seq)
), stored AS (
    SELECT 0::BIGINT AS night, _id, seq, mongo_updated_at AS stamp FROM flat_requests WHERE seq IS NULL
    UNION ALL
    SELECT night, _id, seq, stamp
    FROM (
        SELECT * FROM (
            SELECT night + 1 AS night, _id, seq, stamp, false AS is_offered FROM stored
            UNION ALL
            SELECT o.night, o._id, o.seq, o.stamp, true
            FROM offered o
            JOIN (SELECT max(night) + 1 AS night, max(stamp) AS mark FROM stored) m USING (night)
            WHERE coalesce(o.stamp >= m.mark, true))
        WINDOW w AS (PARTITION BY _id ORDER BY is_offered, seq)
        QUALIFY row_number() OVER w = 1
             OR first_value(stamp) OVER w IS NOT NULL AND stamp <> lag(stamp IGNORE NULLS) OVER w)
    WHERE night <= (SELECT max(night) FROM nights)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY is_offered DESC, seq DESC) = 1
)
SELECT f.* EXCLUDE (seq), n.corrida AS loaded_on
FROM stored s
JOIN flat_requests f ON f._id = s._id AND f.seq IS NOT DISTINCT FROM s.seq
LEFT JOIN nights n ON n.seq = s.seq
WHERE s.night = (SELECT max(night) FROM stored)
