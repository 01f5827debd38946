SELECT country_region, sub_region_1, sub_region_2, previous + 1 AS gap_start, date - 1 AS gap_end,
       (date - previous - 1)::INT AS missing_days
FROM (
    SELECT *, lag(date) OVER (
        PARTITION BY country_region, sub_region_1, sub_region_2 ORDER BY date) AS previous
    FROM mobility_raw
    WHERE country_region IS NOT NULL AND date IS NOT NULL
)
WHERE date - previous > 1
