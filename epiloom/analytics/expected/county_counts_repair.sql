SELECT county_fips_code, date, confirmed AS reported,
       min(confirmed) OVER (
           PARTITION BY county_fips_code ORDER BY date
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS repaired,
       reported <> repaired AS changed
FROM county_days
