WITH counts AS (
    SELECT [country_region, province_state, admin2] AS place, date, max(confirmed) AS confirmed
    FROM case_raw
    WHERE country_region IS NOT NULL AND date IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT place, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counts
    GROUP BY place
), filled AS (
    SELECT place, date, confirmed IS NULL AS is_carried,
           last_value(confirmed IGNORE NULLS) OVER (PARTITION BY place ORDER BY date) AS standing
    FROM calendar
    LEFT JOIN counts USING (place, date)
)
SELECT date, if(place[1] = 'US', 'United States', place[1]) AS country_region,
       sum(standing)::BIGINT AS confirmed, count(*) AS places,
       count(*) FILTER (is_carried) AS places_carried
FROM filled
GROUP BY ALL
