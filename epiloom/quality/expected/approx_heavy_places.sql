SELECT province_state, country_region, count(*) AS estimated_rows
FROM case_raw
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM case_raw)
