-- uses: flat_applicants
SELECT * EXCLUDE (seq) FROM flat_applicants WHERE seq IS NULL
