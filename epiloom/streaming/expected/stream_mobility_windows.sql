SELECT sub_region_1 AS state, date - days::INT AS window_start, count(*) AS feed_rows,
       avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM (SELECT *, unnest(range(7)) AS days FROM mobility_rows)
WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
