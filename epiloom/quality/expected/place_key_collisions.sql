SELECT *, feed_rows * (places - 1) AS extra_rows
FROM (
    SELECT 'case' AS feed, place_text,
           count(DISTINCT [province_state, country_region]) AS places, count(*) AS feed_rows
    FROM case_rows
    GROUP BY place_text
    UNION ALL
    SELECT 'mobility', place_text,
           count(DISTINCT [country_region_code, sub_region_1, sub_region_2, country_region]),
           count(*)
    FROM mobility_rows
    GROUP BY place_text
)
WHERE place_text IS NOT NULL AND places > 1
