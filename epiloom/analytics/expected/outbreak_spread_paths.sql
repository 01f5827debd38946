WITH RECURSIVE onsets AS (
    SELECT fips, min(date) AS onset FROM coded_cases WHERE confirmed >= 100 GROUP BY fips
), parents AS (
    SELECT own.fips, own.onset, if(other.onset < own.onset, neighbour, NULL) AS parent_fips
    FROM onsets AS own
    JOIN county_neighbours USING (fips)
    JOIN onsets AS other ON other.fips = neighbour
    QUALIFY row_number() OVER (PARTITION BY own.fips ORDER BY other.onset, neighbour) = 1
), paths AS (
    SELECT *, fips AS origin_fips, 0 AS hops FROM parents WHERE parent_fips IS NULL
    UNION ALL
    SELECT parents.*, origin_fips, hops + 1
    FROM parents
    JOIN paths ON parents.parent_fips = paths.fips
)
SELECT * FROM paths
