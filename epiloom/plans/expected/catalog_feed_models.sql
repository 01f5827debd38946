WITH contents AS (
    SELECT 'case rows' AS content, place_text AS key FROM case_rows
    UNION ALL
    SELECT 'details', place_text FROM case_rows
    GROUP BY place_text, province_state, country_region,
             latitude, longitude, fips, admin2, combined_key
    UNION ALL
    SELECT 'places', place_text FROM case_rows GROUP BY place_text, province_state, country_region
    UNION ALL
    SELECT 'US places', place_text FROM us_places
    UNION ALL
    SELECT 'county rows', county_fips_code::VARCHAR FROM county_rows
    UNION ALL
    SELECT 'counties', county_fips_code::VARCHAR FROM county_rows
    GROUP BY county_fips_code, county_name
    UNION ALL
    SELECT 'states', state_fips_code::VARCHAR FROM county_rows GROUP BY state_fips_code, state
)
SELECT table_name, count(contents.content) AS row_count,
       count(contents.content) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys
FROM (VALUES
    ('case_keyed', 'case rows'), ('case_fact', 'case rows'), ('case_location_detail', 'details'),
    ('case_location', 'places'), ('case_location_clean', 'places'),
    ('case_us_location', 'US places'), ('case_us_location_clean', 'US places'),
    ('county_fact', 'county rows'), ('county_dim', 'counties'),
    ('state_dim', 'states'), ('state_dim_clean', 'states')
) AS names (table_name, content)
LEFT JOIN contents USING (content)
GROUP BY table_name
