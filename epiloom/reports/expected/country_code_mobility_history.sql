SELECT date, country_region_code, country_region,
       avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM placed_mobility
GROUP BY date, country_region_code, country_region
