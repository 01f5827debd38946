WITH sundays AS (
    SELECT state_fips_code, county_fips_code, date, max(confirmed_cases) AS confirmed
    FROM county_rows
    WHERE state_fips_code > 0 AND county_fips_code > 0 AND dayname(date) = 'Sunday'
    GROUP BY ALL
), rises AS (
    SELECT state_fips_code, county_fips_code, later.date AS week_end,
           later.confirmed - earlier.confirmed AS new_cases
    FROM sundays AS later
    JOIN sundays AS earlier USING (state_fips_code, county_fips_code)
    WHERE earlier.date = later.date - 7 AND later.confirmed > earlier.confirmed
)
SELECT state_fips_code, week_end,
       row_number() OVER (
           PARTITION BY state_fips_code, week_end
           ORDER BY new_cases DESC, county_fips_code)::INT AS rank_no,
       county_fips_code, new_cases
FROM rises
QUALIFY rank_no <= 10
