SELECT date, avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM placed_mobility
WHERE sub_region_1 = 'Texas'
GROUP BY date, country_region
