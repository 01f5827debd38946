WITH sundays AS (
    SELECT state, county_name, date, max(confirmed_cases) AS confirmed
    FROM county_raw
    WHERE dayname(date) = 'Sunday' AND confirmed_cases IS NOT NULL
    GROUP BY ALL
), growths AS (
    SELECT state, county_name, c0.date AS sunday,
           ln((1 + greatest(0, c0.confirmed - c1.confirmed))
              / (1 + greatest(0, c1.confirmed - c2.confirmed))) AS y
    FROM sundays AS c0
    JOIN sundays AS c1 USING (state, county_name)
    JOIN sundays AS c2 USING (state, county_name)
    WHERE c1.date = c0.date - 7 AND c2.date = c0.date - 14
), points AS (
    SELECT state, county_name, sunday, y, avg(workplaces) AS x
    FROM growths
    JOIN postal_names ON state = postal_code
    JOIN mobility_rows ON sub_region_1 = state_name AND sub_region_2 = county_name
    WHERE country_region = 'United States' AND workplaces IS NOT NULL
      AND sunday - date BETWEEN 14 AND 20
    GROUP BY ALL
)
SELECT state, count(*) AS observations, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY state
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
