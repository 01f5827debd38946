SELECT date_trunc('week', date)::DATE AS week_start, country_region,
       CASE WHEN sub_region_2 IS NOT NULL THEN 'district'
            WHEN sub_region_1 IS NOT NULL THEN 'region'
            ELSE 'country' END AS level,
       count(*) AS feed_rows,
       avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM mobility_rows
WHERE country_region IS NOT NULL AND date IS NOT NULL
GROUP BY week_start, country_region, level
