SELECT *
FROM (
    SELECT date, state_name AS state,
           sum(confirmed_cases)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
    FROM county_raw
    JOIN postal_names ON county_raw.state = postal_code
    WHERE date IS NOT NULL
    GROUP BY date, state_name
)
LEFT JOIN (
    SELECT date, sub_region_1 AS state, avg(COLUMNS('workplaces|residential'))
    FROM mobility_rows
    WHERE country_region = 'United States' AND sub_region_2 IS NULL
    GROUP BY date, sub_region_1
) USING (date, state)
