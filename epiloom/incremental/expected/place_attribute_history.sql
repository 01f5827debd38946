WITH days AS (
    SELECT *, (latitude, longitude, fips, combined_key) AS attributes
    FROM case_raw
    WHERE country_region IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_region, province_state, admin2, date
        ORDER BY latitude DESC, longitude DESC, fips DESC, combined_key DESC) = 1
), changes AS (
    SELECT *
    FROM days
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (
        PARTITION BY country_region, province_state, admin2 ORDER BY date)
)
SELECT country_region, province_state, admin2, (row_number() OVER series)::INT AS version,
       latitude, longitude, fips, combined_key,
       date AS valid_from, lead(date) OVER series AS valid_to
FROM changes
WINDOW series AS (PARTITION BY country_region, province_state, admin2 ORDER BY date)
