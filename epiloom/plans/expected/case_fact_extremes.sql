WITH facts AS (
    SELECT fingerprint(place_text) AS location_id, date, confirmed, deaths, recovered, active
    FROM case_rows
), sides AS (
    SELECT 'earliest' AS side, dense_rank() OVER (ORDER BY date NULLS FIRST) AS day, * FROM facts
    UNION ALL
    SELECT 'latest', dense_rank() OVER (ORDER BY date DESC NULLS LAST), * FROM facts
)
SELECT side,
       row_number() OVER (
           PARTITION BY side
           ORDER BY day, location_id NULLS FIRST, confirmed NULLS FIRST, deaths NULLS FIRST,
                    recovered NULLS FIRST, active NULLS FIRST)::INT AS row_no,
       * EXCLUDE (side, day)
FROM sides
QUALIFY row_no <= 5
