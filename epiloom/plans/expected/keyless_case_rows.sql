SELECT count(*) - count(country_region) AS null_id_count FROM case_raw
