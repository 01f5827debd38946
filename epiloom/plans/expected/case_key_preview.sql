SELECT row_number() OVER (
           ORDER BY province_state NULLS FIRST, country_region NULLS FIRST)::INTEGER AS row_no,
       fingerprint(place_text) AS id, province_state, country_region
FROM (FROM case_rows ORDER BY province_state NULLS FIRST, country_region NULLS FIRST LIMIT 5)
