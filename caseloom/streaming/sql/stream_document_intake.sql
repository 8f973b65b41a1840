-- uses: readings
SELECT seq, coleccion, corrida, _id AS document_id, verdict FROM readings
