SELECT date, country_region, confirmed, workplaces, residential
FROM country_case_totals
JOIN country_mobility_means USING (date, country_region)
