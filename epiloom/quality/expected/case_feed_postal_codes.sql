SELECT pieces[1] AS city_county, pieces[2] AS postal_code, count(*) AS feed_rows,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, string_split(province_state, ', ') AS pieces FROM case_raw)
WHERE country_region = 'US' AND len(pieces) > 1
GROUP BY ALL
