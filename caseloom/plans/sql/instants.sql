-- Every text in the data that is valid ISO text, with the UTC instant it stands for.
-- uses: reading_fields
WITH texts AS (
    SELECT fecha AS text FROM peticions
    UNION
    SELECT text FROM reading_fields WHERE type = 'VARCHAR'
), parts AS (
    SELECT text, regexp_extract(
        regexp_replace(text, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM texts
), numbers AS (
    SELECT text, try_cast(p.day AS DATE) AS day,
           ('0' || p.h)::INT AS h, ('0' || p.m)::INT AS m, ('0' || p.s)::INT AS s,
           rpad(p.fraction, 6, '0')::INT AS micros, if(p.sign = '-', -1, 1) AS sign,
           ('0' || p.zone_h)::INT AS zone_h, ('0' || p.zone_m)::INT AS zone_m
    FROM parts
)
SELECT text, day::TIMESTAMP + to_minutes(60 * h + m - sign * (60 * zone_h + zone_m))
             + to_microseconds(1000000 * s + micros) AS instant
FROM numbers
WHERE year(day) >= 1 AND h < 24 AND m < 60 AND s < 60 AND zone_h < 24 AND zone_m < 60
