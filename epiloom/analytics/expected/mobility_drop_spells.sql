WITH low_days AS (
    SELECT [country_region, sub_region_1, sub_region_2] AS place, date, min(workplaces) AS change
    FROM mobility_rows
    WHERE country_region IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
    HAVING change <= -30
), starts AS (
    SELECT *,
           lag(date) OVER (PARTITION BY place ORDER BY date) IS DISTINCT FROM date - 1 AS is_start
    FROM low_days
), spells AS (
    SELECT *, max(date) FILTER (is_start) OVER (PARTITION BY place ORDER BY date) AS spell_start
    FROM starts
)
SELECT place[1] AS country_region, place[2] AS sub_region_1, place[3] AS sub_region_2, spell_start,
       max(date) AS spell_end, count(*)::INT AS spell_days, min(change) AS lowest,
       avg(change) AS mean_change
FROM spells
GROUP BY place, spell_start
HAVING count(*) >= 7
