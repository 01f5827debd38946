-- Case sums per day and US state, where the county feed has that state and day too.
SELECT date, state, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
FROM case_rows
JOIN us_places USING (place_text)
JOIN (
    SELECT DISTINCT date, state_name AS state
    FROM (SELECT DISTINCT date, state_fips_code FROM county_rows)
    JOIN (SELECT DISTINCT state_fips_code, state AS postal_code FROM county_rows)
        USING (state_fips_code)
    JOIN postal_names USING (postal_code)
) USING (date, state)
GROUP BY ALL
