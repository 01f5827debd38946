SELECT * EXCLUDE (place_text) FROM mobility_rows
