SELECT country_region, sub_region_1, sub_region_2, date, measure, percent_change
FROM mobility_rows
UNPIVOT (percent_change FOR measure IN (
    retail_and_rec, grocery_and_pharm, parks, transit_stations, workplaces, residential))
