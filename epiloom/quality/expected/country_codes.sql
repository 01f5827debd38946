SELECT DISTINCT country_region, country_region_code FROM mobility_raw
