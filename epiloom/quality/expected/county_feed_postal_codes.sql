SELECT county_raw.state AS postal_code, count(*) AS feed_rows,
       min(date) AS first_date, max(date) AS last_date, state_name AS state
FROM county_raw
LEFT JOIN postal_names ON county_raw.state = postal_names.postal_code
GROUP BY county_raw.state, state_name
