WITH facts AS (
    SELECT fingerprint(place_text) AS location_id, date,
           retail_and_rec, grocery_and_pharm, parks, transit_stations, workplaces, residential
    FROM mobility_rows
), sides AS (
    SELECT 'earliest' AS side, dense_rank() OVER (ORDER BY date NULLS FIRST) AS day, * FROM facts
    UNION ALL
    SELECT 'latest', dense_rank() OVER (ORDER BY date DESC NULLS LAST), * FROM facts
)
SELECT side,
       row_number() OVER (
           PARTITION BY side
           ORDER BY day, location_id NULLS FIRST, retail_and_rec NULLS FIRST,
                    grocery_and_pharm NULLS FIRST, parks NULLS FIRST, transit_stations NULLS FIRST,
                    workplaces NULLS FIRST, residential NULLS FIRST)::INT AS row_no,
       * EXCLUDE (side, day)
FROM sides
QUALIFY row_no <= 5
