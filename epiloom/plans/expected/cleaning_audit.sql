SELECT state_fips_code, state_name AS state, count(*) AS in_table, count(*) AS in_dump
FROM (SELECT DISTINCT state_fips_code, state AS postal_code FROM county_rows)
LEFT JOIN postal_names USING (postal_code)
GROUP BY ALL
