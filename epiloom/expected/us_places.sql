-- The case feed's US place strings, split into county and state.
SELECT place_text, province_state AS raw_place, len(pieces) > 1 AS is_split,
       if(len(pieces) > 1, pieces[1], NULL) AS city_county,
       if(len(pieces) > 1, state_name, province_state) AS state
FROM (
    SELECT DISTINCT place_text, province_state, string_split(province_state, ', ') AS pieces
    FROM case_rows
    WHERE country_region = 'US'
)
LEFT JOIN postal_names ON postal_code = pieces[2]
