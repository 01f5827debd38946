SELECT fingerprint(concat(sub_region_1, sub_region_2) || country_region) AS id, * FROM mobility_raw
