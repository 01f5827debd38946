SELECT county_fips_code, threshold, min(date) AS reached_on, arg_min(confirmed, date) AS confirmed
FROM county_days
JOIN (VALUES (100), (1000), (10000)) AS levels (threshold) ON confirmed >= threshold
GROUP BY county_fips_code, threshold
