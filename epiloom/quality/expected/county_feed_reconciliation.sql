WITH case_days AS (
    SELECT fips AS county_fips_code, date, max(confirmed) AS in_cases
    FROM coded_cases
    WHERE fips IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY ALL
)
SELECT county_fips_code,
       count(in_cases - confirmed) AS days_both,
       count(*) FILTER (confirmed IS NULL) AS days_case_only,
       count(*) FILTER (in_cases IS NULL) AS days_county_only,
       count(*) FILTER (in_cases <> confirmed) AS days_differing,
       max(abs(in_cases - confirmed)) AS max_difference
FROM case_days
FULL JOIN county_days USING (county_fips_code, date)
GROUP BY ALL
