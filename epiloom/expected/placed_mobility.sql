-- Each mobility row once for every place that shares its text.
SELECT place.* EXCLUDE (place_text), date,
       retail_and_rec, grocery_and_pharm, parks, transit_stations, workplaces, residential
FROM mobility_rows
JOIN (
    SELECT DISTINCT place_text, country_region_code, sub_region_1, sub_region_2, country_region
    FROM mobility_rows
) AS place USING (place_text)
