WITH received AS (
    SELECT DISTINCT *, [country_region, province_state, admin2] AS place,
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM case_updates
    WHERE country_region IS NOT NULL AND date IS NOT NULL
), published AS (
    SELECT [country_region, province_state, admin2] AS place, date, max(confirmed) AS first_count
    FROM case_raw
    GROUP BY ALL
)
SELECT received_day, country_region, count(*) AS updates,
       count(*) - count(published.date) AS new_reports,
       count(published.date) FILTER (confirmed IS DISTINCT FROM first_count) AS changed,
       count(*) FILTER (received_day - received.date > 7) AS very_late
FROM received
LEFT JOIN published USING (place, date)
GROUP BY received_day, country_region
