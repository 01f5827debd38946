SELECT DISTINCT fingerprint(place_text) AS id,
       province_state, country_region, latitude, longitude, fips, admin2, combined_key
FROM case_rows
