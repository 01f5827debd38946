SELECT fingerprint(place_text) AS id, raw_place AS province_state FROM us_places
