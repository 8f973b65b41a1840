-- Every top-level field of every readable document.
-- uses: readings
SELECT seq, corrida, coleccion, f.key AS campo, f.value, f.type, f.value ->> '$' AS text
FROM readings, json_each(object) AS f
