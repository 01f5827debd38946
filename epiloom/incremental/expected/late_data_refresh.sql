WITH reports AS (
    SELECT concat(province_state) || country_region AS place_text, date, confirmed
    FROM (FROM case_raw UNION ALL BY NAME FROM latest_updates)
    QUALIFY row_number() OVER (
        PARTITION BY country_region, province_state, admin2, date
        ORDER BY update_id DESC, confirmed DESC) = 1
), case_places AS (
    SELECT concat(province_state) || country_region AS place_text,
           if(country_region = 'US', 'United States', country_region) AS country
    FROM (FROM case_raw UNION ALL BY NAME FROM case_updates)
    GROUP BY province_state, country_region
), all_moves AS (
    SELECT concat(sub_region_1, sub_region_2) || country_region AS place_text, *
    FROM (FROM mobility_raw UNION ALL BY NAME FROM delivered_rows)
), moves AS (
    FROM all_moves
    QUALIFY rank() OVER (
        PARTITION BY country_region, sub_region_1, sub_region_2, date
        ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
), move_places AS (
    SELECT place_text, country_region AS country
    FROM all_moves
    GROUP BY place_text, country_region_code, sub_region_1, sub_region_2, country_region
)
SELECT date, country AS country_region, confirmed, workplaces, residential
FROM (
    SELECT date, country, sum(confirmed)::BIGINT AS confirmed
    FROM reports JOIN case_places USING (place_text)
    GROUP BY ALL
)
JOIN (
    SELECT date, country, avg(workplaces_percent_change_from_baseline) AS workplaces,
           avg(residential_percent_change_from_baseline) AS residential
    FROM moves JOIN move_places USING (place_text)
    GROUP BY ALL
) USING (date, country)
