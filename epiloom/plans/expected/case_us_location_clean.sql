SELECT fingerprint(place_text) AS id, city_county, state AS province_state FROM us_places
