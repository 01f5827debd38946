WITH dated AS (
    SELECT * REPLACE (if(country_region = 'US', 'United States', country_region) AS country_region)
    FROM case_raw
    WHERE country_region IS NOT NULL AND date IS NOT NULL
), totals AS (
    SELECT date, level, country_region, province_state,
           sum(COLUMNS('confirmed|deaths|recovered|active'))::BIGINT
    FROM (
        SELECT 'province' AS level, * FROM dated
        UNION ALL BY NAME
        SELECT 'country' AS level, * EXCLUDE (province_state) FROM dated
        UNION ALL BY NAME
        SELECT 'world' AS level, * EXCLUDE (province_state, country_region) FROM dated
    )
    GROUP BY date, level, country_region, province_state
)
SELECT *, if(confirmed > 0, deaths / confirmed, NULL) AS fatality_ratio FROM totals
