SELECT province_state,
       CASE WHEN coalesce(province_state, '') = '' THEN 'missing'
            WHEN is_split THEN 'unknown_code'
            ELSE 'not_a_state' END AS reason,
       count(*) AS feed_rows, min(date) AS first_date, max(date) AS last_date,
       max(confirmed) AS max_confirmed
FROM case_raw
JOIN us_places ON province_state IS NOT DISTINCT FROM raw_place
ANTI JOIN postal_names ON state = state_name
WHERE country_region = 'US'
GROUP BY ALL
