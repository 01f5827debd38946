-- Case sums per day and country.
SELECT date, country_region, sum(COLUMNS('confirmed|deaths|recovered|active'))::BIGINT
FROM placed_cases
GROUP BY date, country_region
