SELECT fingerprint(place_text) AS location_id, date,
       retail_and_rec, grocery_and_pharm, parks, transit_stations, workplaces, residential
FROM mobility_rows
