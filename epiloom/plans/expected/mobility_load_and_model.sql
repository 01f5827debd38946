SELECT fingerprint(concat(sub_region_1, sub_region_2) || country_region) AS location_id, date,
       retail_and_recreation_percent_change_from_baseline AS retail_and_rec,
       grocery_and_pharmacy_percent_change_from_baseline AS grocery_and_pharm,
       parks_percent_change_from_baseline AS parks,
       transit_stations_percent_change_from_baseline AS transit_stations,
       workplaces_percent_change_from_baseline AS workplaces,
       residential_percent_change_from_baseline AS residential
FROM delivered_rows
