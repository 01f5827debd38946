SELECT date, avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM placed_mobility
WHERE country_region_code = 'US'
GROUP BY date
