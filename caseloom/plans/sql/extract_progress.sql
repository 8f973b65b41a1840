-- uses: flat_entries
SELECT * EXCLUDE (seq) FROM flat_entries WHERE seq IS NULL
