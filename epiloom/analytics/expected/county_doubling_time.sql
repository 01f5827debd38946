SELECT county_fips_code, week_end, points, exp(slope) AS daily_factor,
       if(slope >= 0.000001, ln(2) / slope, NULL) AS doubling_days
FROM (
    SELECT county_fips_code, sunday.date AS week_end, count(*)::INT AS points,
           regr_slope(ln(point.confirmed), point.date - DATE '2020-01-01') AS slope
    FROM county_days AS sunday
    JOIN county_days AS point USING (county_fips_code)
    WHERE dayname(sunday.date) = 'Sunday' AND sunday.date - point.date BETWEEN 0 AND 13
      AND sunday.confirmed > 0 AND point.confirmed > 0
    GROUP BY ALL
)
WHERE points >= 7
