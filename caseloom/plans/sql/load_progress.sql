-- uses: flat_entries
SELECT * EXCLUDE (seq)
FROM flat_entries
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY seq DESC NULLS LAST) = 1
