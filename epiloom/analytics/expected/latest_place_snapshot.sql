SELECT country_region, province_state, admin2, date, confirmed, deaths, recovered, active,
       (max(date) OVER () - date)::INT AS days_behind
FROM case_raw
WHERE country_region IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country_region, province_state, admin2
    ORDER BY date DESC, confirmed DESC, deaths DESC, recovered DESC, active DESC) = 1
