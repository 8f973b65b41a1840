-- Every place is compared with every facility. DuckDB measures bytes, so within each pair the
-- characters are first replaced by single-byte stand-ins.
WITH texts AS (
    SELECT lugar.nombre AS text FROM peticions UNION SELECT nombre FROM unidades
), folded AS (
    SELECT text, regexp_extract_all(trim(regexp_replace(regexp_replace(
               translate(lower(text), 'áéíóúüñ', 'aeiouun'), '[\x{300}-\x{36f}]', '', 'g'),
               ' +', ' ', 'g'), ' '), '(?s).') AS letters
    FROM texts
    WHERE text IS NOT NULL
), places AS (
    SELECT * FROM folded ANTI JOIN unidades ON nombre = text
), facilities AS (
    SELECT text, letters, max(complejo) AS complejo FROM folded JOIN unidades ON nombre = text GROUP BY ALL
), pairs AS (
    SELECT p.text AS lugar, f.text AS unidad, f.complejo, p.letters AS a, f.letters AS b,
           list_distinct(p.letters || f.letters) AS alphabet
    FROM places p JOIN facilities f ON abs(len(p.letters) - len(f.letters)) <= 2
), measured AS (
    SELECT lugar, unidad, complejo, levenshtein(
               concat(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], '')),
               concat(array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')))::INT AS distance
    FROM pairs
), nearest AS (
    SELECT * FROM measured
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY lugar ORDER BY distance, unidad DESC) = 1
)
SELECT r._id, p.text AS lugar, n.unidad, n.distance, n.complejo
FROM peticions r
JOIN places p ON p.text = r.lugar.nombre
LEFT JOIN nearest n ON n.lugar = p.text
