-- Each case row once for every place that shares its text, with the country harmonized.
SELECT place.province_state,
       if(place.country_region = 'US', 'United States', place.country_region) AS country_region,
       date, confirmed, deaths, recovered, active
FROM case_rows
JOIN (SELECT DISTINCT place_text, province_state, country_region FROM case_rows) AS place
    USING (place_text)
