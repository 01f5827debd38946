WITH from_cases AS (
    SELECT date, state, sum(confirmed)::BIGINT AS case_confirmed
    FROM case_raw
    JOIN us_places ON province_state = raw_place
    WHERE country_region = 'US' AND state IN (SELECT state_name FROM postal_names)
    GROUP BY ALL
), from_counties AS (
    SELECT date, state_name AS state, sum(confirmed_cases)::BIGINT AS county_confirmed
    FROM county_raw
    JOIN postal_names ON county_raw.state = postal_code
    GROUP BY date, state_name
)
SELECT date, state, case_confirmed, county_confirmed,
       case_confirmed - county_confirmed AS difference,
       CASE WHEN from_cases.state IS NULL THEN 'county'
            WHEN from_counties.state IS NULL THEN 'case'
            ELSE 'both' END AS found_in
FROM from_cases
FULL JOIN from_counties USING (date, state)
WHERE date IS NOT NULL
