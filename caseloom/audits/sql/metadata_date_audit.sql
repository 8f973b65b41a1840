-- uses: read_attributes
WITH judged AS (
    SELECT m.origin, m.owner_id AS parent_id, m.ordinal, m.tipo, m.fecha_text AS fecha,
           CASE WHEN c._id IS NULL THEN 'unknown_type'
                WHEN c.tieneFecha AND coalesce(m.fecha_text, '') = '' THEN 'missing_date'
                WHEN m.fecha_text <> '' AND m.fecha IS NULL THEN 'bad_date'
                WHEN m.fecha_text <> '' AND NOT c.tieneFecha THEN 'unexpected_date' END AS problem
    FROM read_attributes m
    LEFT JOIN catalogos c ON c.coleccion = 'tipometadatos' AND c._id = m.tipo
    WHERE m.seq IS NULL
)
SELECT * FROM judged WHERE problem IS NOT NULL
