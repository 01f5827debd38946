-- The dated case rows, with their county code if it is a positive integer.
SELECT * REPLACE (nullif(try_cast(regexp_extract(fips, '^ *(\d+) *$', 1) AS BIGINT), 0) AS fips),
       abs(latitude) <= 90 AND abs(longitude) <= 180
           AND NOT (latitude = 0 AND longitude = 0) AS has_position
FROM case_raw
WHERE date IS NOT NULL
