SELECT date, if(country_region = 'US', 'United States', country_region) AS country_region,
       count(*) AS reports, sum(COLUMNS('confirmed|deaths|recovered|active'))::BIGINT
FROM latest_updates
GROUP BY 1, 2
