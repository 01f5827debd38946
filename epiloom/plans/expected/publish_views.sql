WITH view_rows AS (
    SELECT 'v_world_cases' AS view_name, date FROM country_case_totals
    UNION ALL
    SELECT 'v_world_mobility', date FROM country_mobility_means
    UNION ALL
    SELECT 'v_world_cross', date
    FROM country_case_totals JOIN country_mobility_means USING (date, country_region)
    UNION ALL
    SELECT 'v_us_mobility', date FROM placed_mobility WHERE country_region_code = 'US' GROUP BY date
    UNION ALL
    SELECT 'v_us_cases_by_state', date FROM covered_state_totals
    UNION ALL
    SELECT 'v_tx_mobility', date
    FROM placed_mobility WHERE sub_region_1 = 'Texas' GROUP BY date, country_region
    UNION ALL
    SELECT 'v_tx_cases_by_county', date FROM texas_county_rows
)
SELECT view_name, count(view_rows.view_name) AS row_count,
       min(date) AS first_date, max(date) AS last_date
FROM unnest([
    'v_world_cases', 'v_world_mobility', 'v_world_cross', 'v_us_mobility', 'v_us_cases_by_state',
    'v_tx_mobility', 'v_tx_cases_by_county'
]) AS names (view_name)
LEFT JOIN view_rows USING (view_name)
GROUP BY view_name
