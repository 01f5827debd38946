WITH keys AS (
    SELECT unnest(['mobility_keyed', 'mobility_fact']) AS table_name, country_region
    FROM mobility_raw
    UNION ALL
    SELECT unnest(['case_keyed', 'case_fact']), country_region FROM case_raw
    UNION ALL
    SELECT 'mobility_location', country_region FROM mobility_raw
    GROUP BY country_region_code, sub_region_1, sub_region_2, country_region
    UNION ALL
    SELECT 'case_location_detail', country_region FROM case_raw
    GROUP BY province_state, country_region, latitude, longitude, fips, admin2, combined_key
    UNION ALL
    SELECT 'case_location', country_region FROM case_raw GROUP BY province_state, country_region
    UNION ALL
    SELECT 'case_us_location', 'US' FROM us_places
)
SELECT table_name, count(keys.table_name) AS row_count,
       count(keys.table_name) - count(country_region) AS null_id_count
FROM unnest([
    'mobility_keyed', 'mobility_fact', 'mobility_location', 'case_keyed', 'case_fact',
    'case_location_detail', 'case_location', 'case_us_location'
]) AS names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
