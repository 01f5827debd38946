SELECT country_region, province_state, admin2, date, confirmed, deaths, recovered, active,
       update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN count(*) OVER report > 1 THEN 'updated'
            ELSE 'inserted' END AS action
FROM (FROM case_raw UNION ALL BY NAME FROM latest_updates)
WHERE country_region IS NOT NULL AND date IS NOT NULL
WINDOW report AS (PARTITION BY country_region, province_state, admin2, date)
QUALIFY row_number() OVER (
    report ORDER BY update_id DESC, confirmed DESC, deaths DESC, recovered DESC, active DESC) = 1
