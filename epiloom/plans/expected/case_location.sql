SELECT DISTINCT fingerprint(place_text) AS id, province_state, country_region FROM case_rows
