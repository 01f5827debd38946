SELECT fingerprint(place_text) AS id, * EXCLUDE (place_text) FROM case_rows
