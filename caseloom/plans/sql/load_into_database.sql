-- uses: load_requests
SELECT * FROM load_requests
