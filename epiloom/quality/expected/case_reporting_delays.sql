WITH delays AS (
    SELECT DISTINCT update_id, country_region,
           (make_timestamp(epoch_us(received_at))::DATE - date)::INT AS days_late
    FROM case_updates
    WHERE country_region IS NOT NULL AND date IS NOT NULL
)
SELECT DISTINCT country_region, days_late,
       count(*) OVER (PARTITION BY country_region, days_late) AS updates,
       cume_dist() OVER (PARTITION BY country_region ORDER BY days_late) AS share_received
FROM delays
