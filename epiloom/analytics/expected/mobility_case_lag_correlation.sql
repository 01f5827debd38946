WITH totals AS (
    SELECT if(country_region = 'US', 'United States', country_region) AS country, date,
           sum(confirmed) AS total
    FROM case_raw
    GROUP BY ALL
    HAVING total > 0
), growths AS (
    SELECT country, later.date, ln(later.total / earlier.total) AS growth
    FROM totals AS later
    JOIN totals AS earlier USING (country)
    WHERE earlier.date = later.date - 7
), moves AS (
    SELECT country_region, date, avg(workplaces) AS change
    FROM mobility_rows
    WHERE workplaces IS NOT NULL
    GROUP BY ALL
)
SELECT country_region, (growths.date - moves.date)::INT AS lag_days, count(*) AS pairs,
       if(count(DISTINCT growth) > 1 AND count(DISTINCT change) > 1,
          corr(growth, change), NULL) AS correlation
FROM growths
JOIN moves ON country = country_region AND growths.date - moves.date BETWEEN 0 AND 28
GROUP BY country_region, lag_days
HAVING count(*) >= 3
