-- Every county row with its codes read as integers.
SELECT * REPLACE (
    try_cast(regexp_extract(county_fips_code, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS county_fips_code,
    try_cast(regexp_extract(state_fips_code, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS state_fips_code)
FROM county_raw
