SELECT feed, place_text, count(*) AS feed_rows, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'case' AS feed, place_text, date FROM case_rows
    UNION ALL
    SELECT 'mobility', place_text, date FROM mobility_rows
)
GROUP BY ALL
