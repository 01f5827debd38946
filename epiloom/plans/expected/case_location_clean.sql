SELECT fingerprint(place_text) AS id, province_state,
       if(country_region = 'US', 'United States', country_region) AS country_region
FROM (SELECT DISTINCT place_text, province_state, country_region FROM case_rows)
