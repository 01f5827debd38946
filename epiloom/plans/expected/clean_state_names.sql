SELECT state_fips_code, state_name AS state
FROM (SELECT DISTINCT state_fips_code, state AS postal_code FROM county_rows)
LEFT JOIN postal_names USING (postal_code)
