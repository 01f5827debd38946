SELECT * FROM country_mobility_means
