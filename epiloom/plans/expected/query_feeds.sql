SELECT province_state, count(*) AS feed_rows, max(confirmed) AS max_confirmed
FROM case_raw
WHERE country_region = 'US'
GROUP BY ALL
