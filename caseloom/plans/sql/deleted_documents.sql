-- The documents whose last reading carries a valid deletedAt.
-- uses: dated_documents, instants
WITH last_read AS (
    SELECT * FROM dated_documents
    QUALIFY row_number() OVER (PARTITION BY coleccion, _id ORDER BY seq DESC) = 1
)
SELECT coleccion, _id, instant AS deleted_at, corrida
FROM last_read JOIN instants ON text = (doc ->> 'deletedAt')
