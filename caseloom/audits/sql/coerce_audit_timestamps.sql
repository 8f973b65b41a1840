-- uses: reading_fields, instants
SELECT seq, coleccion, campo, if(type = 'VARCHAR', instant, NULL) AS instante
FROM reading_fields LEFT JOIN instants USING (text)
WHERE contains(lower(campo), 'tedat')
