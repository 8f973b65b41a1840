-- uses: flat_affected_people
SELECT * EXCLUDE (seq) FROM flat_affected_people WHERE seq IS NULL
