SELECT * FROM country_case_totals
