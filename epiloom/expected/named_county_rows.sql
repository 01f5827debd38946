-- Every county row once, under the names that its codes most often come with.
WITH states AS (
    SELECT state_fips_code, state_name
    FROM county_rows JOIN postal_names ON state = postal_code
    GROUP BY state_fips_code, state_name
    QUALIFY row_number() OVER (PARTITION BY state_fips_code ORDER BY count(*) DESC, state_name) = 1
), counties AS (
    SELECT state_fips_code, county_fips_code, county_name AS county
    FROM county_rows
    WHERE county_name IS NOT NULL
    GROUP BY state_fips_code, county_fips_code, county_name
    QUALIFY row_number() OVER (
        PARTITION BY state_fips_code, county_fips_code ORDER BY count(*) DESC, county_name) = 1
)
SELECT date, state_name AS state, county, confirmed_cases AS confirmed, deaths
FROM county_rows
LEFT JOIN states USING (state_fips_code)
LEFT JOIN counties USING (state_fips_code, county_fips_code)
