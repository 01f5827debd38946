SELECT fingerprint(coalesce(province_state, '') || country) AS id, province_state,
       if(country = 'US', 'United States', country) AS country_region,
       bool_and(is_update) AS is_new
FROM (
    SELECT province_state, country_region AS country, false AS is_update FROM case_raw
    UNION
    SELECT province_state, country_region, true FROM case_updates
)
GROUP BY province_state, country
