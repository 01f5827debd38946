WITH counts AS (
    SELECT state, county_name, date, max(confirmed_cases) AS confirmed, max(deaths) AS deaths
    FROM county_raw
    WHERE state IS NOT NULL AND county_name IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT postal_code, sub_region_2, date AS mobility_date, avg(COLUMNS('workplaces|residential'))
    FROM mobility_rows
    JOIN postal_names ON sub_region_1 = state_name
    WHERE country_region = 'United States'
    GROUP BY postal_code, sub_region_2, date
)
SELECT counts.*, mobility_date, workplaces, residential
FROM counts
LEFT JOIN moves
    ON state = postal_code AND county_name = sub_region_2 AND date - mobility_date BETWEEN 0 AND 6
QUALIFY row_number() OVER (PARTITION BY state, county_name, date ORDER BY mobility_date DESC) = 1
