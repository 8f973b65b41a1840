-- uses: entry_states
WITH moves AS (
    SELECT peticion, state AS from_state, lead(state) OVER w AS to_state,
           (lead(epoch_us(fecha)) OVER w - epoch_us(fecha)) // 1000000 AS took
    FROM entry_states
    WHERE peticion IS NOT NULL
    WINDOW w AS (PARTITION BY peticion ORDER BY fecha, _id)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT peticion) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability,
       avg(took) AS mean_seconds
FROM moves
WHERE took IS NOT NULL
GROUP BY from_state, to_state
