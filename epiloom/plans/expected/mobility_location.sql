SELECT DISTINCT fingerprint(place_text) AS id,
       country_region_code, sub_region_1, sub_region_2, country_region
FROM mobility_rows
