SELECT date, if(country_region = 'US', 'United States', country_region) AS country_region,
       sum(COLUMNS('confirmed|deaths|recovered|active'))::BIGINT,
       count(update_id) AS updated_reports
FROM (
    SELECT *
    FROM (FROM case_raw UNION ALL BY NAME FROM latest_updates)
    WHERE country_region IS NOT NULL AND date IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY country_region, province_state, admin2, date ORDER BY update_id NULLS LAST) = 1
)
GROUP BY 1, 2
