SELECT country_region, province_state, admin2, date, confirmed, deaths, recovered, active,
       concat_ws(',',
           if(country_region IS NULL, 'no_country', NULL),
           if(date IS NULL, 'no_date', NULL),
           if(confirmed IS NULL, 'no_confirmed', NULL),
           if(confirmed < 0 OR deaths < 0 OR recovered < 0 OR active < 0, 'negative_count', NULL),
           if(deaths > confirmed, 'deaths_over_confirmed', NULL),
           if(recovered > confirmed, 'recovered_over_confirmed', NULL)) AS reasons
FROM case_raw
WHERE reasons <> ''
