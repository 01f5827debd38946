SELECT date, country_region, avg(COLUMNS('retail|grocery|parks|transit|workplaces|residential'))
FROM placed_mobility
WHERE coalesce(sub_region_1, sub_region_2) IS NULL AND date IS NOT NULL
GROUP BY date, country_region
