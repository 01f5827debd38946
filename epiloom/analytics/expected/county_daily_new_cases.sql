SELECT *, sum(new_cases) OVER (
    PARTITION BY county_fips_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7d
FROM (
    SELECT *, confirmed - lag(confirmed) OVER (
        PARTITION BY county_fips_code ORDER BY date) AS new_cases
    FROM county_days
)
