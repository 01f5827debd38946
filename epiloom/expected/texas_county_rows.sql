-- The county rows of Texas, once for each name that their county code has.
SELECT date, named.county_name AS county, confirmed_cases AS confirmed, deaths
FROM county_rows
JOIN (SELECT DISTINCT county_fips_code, county_name FROM county_rows) AS named
    USING (county_fips_code)
WHERE state_fips_code IN (SELECT state_fips_code FROM county_rows WHERE state = 'TX')
