-- The current update of each report.
SELECT *
FROM case_updates
WHERE country_region IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country_region, province_state, admin2, date
    ORDER BY received_at DESC, update_id DESC) = 1
