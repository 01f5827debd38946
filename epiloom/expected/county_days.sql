-- Each real county's greatest count per day.
SELECT county_fips_code, date, max(confirmed_cases) AS confirmed
FROM county_rows
WHERE county_fips_code > 0 AND date IS NOT NULL AND confirmed_cases IS NOT NULL
GROUP BY ALL
