SELECT 'case_raw' AS view_name, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM case_raw
UNION ALL
SELECT 'county_raw', count(*), min(date), max(date) FROM county_raw
UNION ALL
SELECT 'mobility_raw', count(*), min(date), max(date) FROM mobility_raw
