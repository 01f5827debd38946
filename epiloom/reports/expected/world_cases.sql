SELECT * FROM country_case_totals ORDER BY date DESC NULLS LAST, country_region LIMIT 12
