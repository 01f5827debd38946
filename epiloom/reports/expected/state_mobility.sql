SELECT date, avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM placed_mobility
WHERE sub_region_1 = 'Texas'
GROUP BY date, country_region
ORDER BY date DESC NULLS LAST,
         2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST, 7 NULLS FIRST
LIMIT 5
