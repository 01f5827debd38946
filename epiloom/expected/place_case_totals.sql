-- Case sums per day and place.
SELECT date,
       if(place.country_region = 'US', 'United States', place.country_region) AS country_region,
       place.province_state, sum(COLUMNS('confirmed|deaths|recovered|active'))::BIGINT
FROM case_rows
JOIN (SELECT DISTINCT place_text, province_state, country_region FROM case_rows) AS place
    USING (place_text)
GROUP BY date, place.country_region, place.province_state
