-- Mobility means per day and country.
SELECT date, country_region, avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM placed_mobility
GROUP BY date, country_region
