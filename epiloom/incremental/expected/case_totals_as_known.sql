WITH versions AS (
    SELECT country_region, province_state, admin2, date, max(confirmed) AS confirmed,
           0 AS turn, -1 AS days_late
    FROM case_raw
    GROUP BY ALL
    UNION ALL
    SELECT country_region, province_state, admin2, date, confirmed,
           rank() OVER (ORDER BY received_at, update_id),
           (epoch_us(received_at) - epoch_us(date::TIMESTAMP)) / 86400e6
    FROM case_updates
), reports AS (
    SELECT country_region, province_state, admin2, date,
           max(confirmed) FILTER (turn = 0) AS confirmed_first,
           last(confirmed ORDER BY turn) FILTER (days_late < 3) AS confirmed_day_3,
           last(confirmed ORDER BY turn) FILTER (days_late < 14) AS confirmed_day_14,
           last(confirmed ORDER BY turn) AS confirmed_final
    FROM versions
    WHERE country_region IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT date, if(country_region = 'US', 'United States', country_region) AS country_region,
       sum(COLUMNS('confirmed'))::BIGINT
FROM reports
GROUP BY 1, 2
