SELECT *
FROM texas_county_rows
LEFT JOIN (
    SELECT date, city_county AS county,
           sum(confirmed)::BIGINT AS case_confirmed, sum(deaths)::BIGINT AS case_deaths
    FROM case_rows
    JOIN us_places USING (place_text)
    WHERE state = 'Texas'
    GROUP BY ALL
) USING (date, county)
