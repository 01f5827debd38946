WITH staged AS (
    SELECT concat(sub_region_1, sub_region_2) || country_region AS place_text, *
    FROM (FROM mobility_raw UNION ALL BY NAME FROM delivered_rows)
), moves AS (
    SELECT date, place.country_region,
           avg(workplaces_percent_change_from_baseline) AS workplaces,
           avg(residential_percent_change_from_baseline) AS residential
    FROM staged
    JOIN (
        SELECT DISTINCT place_text, country_region_code, sub_region_1, sub_region_2, country_region
        FROM staged
    ) AS place USING (place_text)
    GROUP BY ALL
)
SELECT date, country_region, confirmed, workplaces, residential
FROM country_case_totals
JOIN moves USING (date, country_region)
