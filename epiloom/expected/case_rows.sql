-- Every case row with the text behind its key.
SELECT CASE WHEN province_state IS NULL THEN country_region
            ELSE province_state || country_region END AS place_text, *
FROM case_raw
