SELECT * FROM country_mobility_means ORDER BY date DESC NULLS LAST, country_region LIMIT 12
