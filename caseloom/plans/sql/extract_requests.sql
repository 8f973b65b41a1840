-- uses: flat_requests
SELECT * EXCLUDE (seq) FROM flat_requests WHERE seq IS NULL
