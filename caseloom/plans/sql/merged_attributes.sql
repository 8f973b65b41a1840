-- One row per element id: its first owner and its last values.
-- uses: read_attributes
SELECT origin, _id,
       first_value(owner_id) OVER (PARTITION BY origin, _id
                                   ORDER BY seq NULLS FIRST, owner_id, ordinal) AS first_owner,
       tipo AS tipometadato_id, detalle, fecha
FROM read_attributes
WHERE _id IS NOT NULL AND tipo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin, _id
                           ORDER BY seq DESC NULLS LAST, owner_id DESC, ordinal DESC) = 1
