WITH totals AS (
    SELECT country_region, province_state, date, sum(greatest_count)::BIGINT AS confirmed
    FROM (
        SELECT country_region, province_state, admin2, date, max(confirmed) AS greatest_count
        FROM case_raw
        WHERE country_region IS NOT NULL AND date IS NOT NULL AND confirmed IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY country_region, province_state, date
), started AS (
    SELECT *
    FROM totals
    QUALIFY max(confirmed) OVER (PARTITION BY country_region, province_state ORDER BY date) >= 100
)
SELECT country_region, province_state, (date - first_value(date) OVER curve)::INT AS day_no, date,
       confirmed, confirmed / first_value(confirmed) OVER curve AS multiple
FROM started
WINDOW curve AS (PARTITION BY country_region, province_state ORDER BY date)
