SELECT fingerprint(place_text) AS location_id, date, confirmed, deaths, recovered, active
FROM case_rows
