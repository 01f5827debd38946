SELECT date, country_region, confirmed, workplaces, residential
FROM country_case_totals
JOIN (
    SELECT date, country_region, avg(COLUMNS('workplaces|residential'))
    FROM placed_mobility
    GROUP BY date, country_region, country_region_code
) USING (date, country_region)
ORDER BY date DESC, country_region, workplaces NULLS FIRST, residential NULLS FIRST
LIMIT 12
