SELECT column_name, code, count(*) AS feed_rows,
       try_cast(regexp_extract(code, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS read_as
FROM county_raw
UNPIVOT (code FOR column_name IN (county_fips_code, state_fips_code))
GROUP BY column_name, code
