-- uses: read_attributes
SELECT _id, first(owner_id ORDER BY seq NULLS FIRST, owner_id) AS kept_under,
       last(owner_id ORDER BY seq NULLS FIRST, owner_id) AS values_from,
       count(DISTINCT owner_id) AS entries
FROM read_attributes
WHERE origin = 'avances' AND _id IS NOT NULL AND tipo IS NOT NULL
GROUP BY _id
HAVING entries > 1
