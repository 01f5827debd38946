WITH rises AS (
    SELECT later.county_fips_code, later.date, later.confirmed - earlier.confirmed AS new_cases
    FROM county_days AS later
    JOIN county_days AS earlier
        ON earlier.county_fips_code = later.county_fips_code AND earlier.date = later.date - 1
)
SELECT *, median(new_cases) OVER fortnight AS usual
FROM rises
WINDOW fortnight AS (
    PARTITION BY county_fips_code ORDER BY date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER fortnight >= 7 AND new_cases >= 20 AND new_cases > 5 * usual
