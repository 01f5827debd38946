SELECT 'case_raw' AS table_name, count(*) AS row_count FROM case_raw
UNION ALL
SELECT 'county_raw', count(*) FROM county_raw
UNION ALL
SELECT 'mobility_raw', count(*) FROM mobility_raw
