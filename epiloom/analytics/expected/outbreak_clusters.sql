WITH RECURSIVE sundays AS (
    SELECT fips, date, max(confirmed) AS confirmed
    FROM coded_cases
    WHERE dayname(date) = 'Sunday' AND fips IN (SELECT fips FROM county_neighbours)
    GROUP BY ALL
), hot AS (
    SELECT later.date AS week_end, fips, later.confirmed - earlier.confirmed AS new_cases
    FROM sundays AS later
    JOIN sundays AS earlier USING (fips)
    WHERE earlier.date = later.date - 7 AND new_cases >= 100
), links AS (
    SELECT a.week_end, a.fips, neighbour
    FROM hot AS a
    JOIN county_neighbours USING (fips)
    JOIN hot AS b ON b.week_end = a.week_end AND b.fips = neighbour
), reached (week_end, fips, source) AS (
    -- Only a county without a lesser neighbour can be the least of its cluster.
    SELECT week_end, fips, fips FROM links GROUP BY week_end, fips HAVING min(neighbour) = fips
    UNION
    SELECT week_end, neighbour, source FROM reached JOIN links USING (week_end, fips)
    WHERE source < neighbour
)
SELECT *, count(*) OVER (PARTITION BY week_end, cluster_id) AS cluster_size
FROM hot
JOIN (SELECT week_end, fips, min(source) AS cluster_id FROM reached GROUP BY ALL)
    USING (week_end, fips)
