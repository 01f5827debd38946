SELECT country_region, province_state, admin2, date, count(*) AS copies,
       count(DISTINCT [confirmed, deaths, recovered, active]) AS versions,
       (sum(confirmed) - max(confirmed))::BIGINT AS excess_confirmed
FROM case_raw
WHERE country_region IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
