WITH names AS (
    SELECT feed, country_region, count(*) AS feed_rows,
           min(date) AS first_date, max(date) AS last_date,
           list_sort(list_distinct(
               regexp_extract_all(lower(strip_accents(country_region)), '\pL+'))) AS words
    FROM (
        SELECT 'case' AS feed, date,
               if(country_region = 'US', 'United States', country_region) AS country_region
        FROM case_raw
        UNION ALL
        SELECT 'mobility', date, country_region FROM mobility_raw
    )
    WHERE country_region IS NOT NULL
    GROUP BY feed, country_region
)
SELECT * EXCLUDE (words), (
    SELECT min(other.country_region)
    FROM names AS other
    WHERE other.feed <> names.feed AND other.words = names.words AND len(other.words) > 0
) AS suggestion
FROM names
QUALIFY count(*) OVER (PARTITION BY country_region) = 1
