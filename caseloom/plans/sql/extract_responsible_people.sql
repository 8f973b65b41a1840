-- uses: flat_responsible_people
SELECT * EXCLUDE (seq) FROM flat_responsible_people WHERE seq IS NULL
