SELECT * EXCLUDE (country_region) FROM country_case_totals WHERE country_region = 'United States'
