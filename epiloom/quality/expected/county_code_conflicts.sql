SELECT kind, code, label, count(*) AS feed_rows, min(date) AS first_date, max(date) AS last_date,
       row_number() OVER (
           PARTITION BY kind, code ORDER BY count(*) DESC, label NULLS LAST) = 1 AS is_most_used
FROM (
    SELECT 'county' AS kind, county_fips_code AS code, county_name AS label, date FROM county_rows
    UNION ALL
    SELECT 'state', state_fips_code, state, date FROM county_rows
)
WHERE code IS NOT NULL
GROUP BY kind, code, label
QUALIFY count(*) OVER (PARTITION BY kind, code) > 1
