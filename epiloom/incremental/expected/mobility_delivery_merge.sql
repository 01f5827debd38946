SELECT * EXCLUDE (file_name, line_no, delivered_at)
FROM (
    FROM mobility_raw
    UNION ALL BY NAME
    FROM delivered_rows WHERE country_region IS NOT NULL AND date IS NOT NULL
)
QUALIFY rank() OVER (
    PARTITION BY country_region, sub_region_1, sub_region_2, date
    ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
