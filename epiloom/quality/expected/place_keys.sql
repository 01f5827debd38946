SELECT 'case' AS feed, fingerprint(place_text) AS id, place_text FROM case_rows
UNION
SELECT 'mobility', fingerprint(place_text), place_text FROM mobility_rows
