WITH RECURSIVE seen AS (
    SELECT dense_rank() OVER (
               ORDER BY country_region, province_state NULLS FIRST, admin2 NULLS FIRST) AS id, *
    FROM coded_cases
    WHERE country_region IS NOT NULL
), spellings AS (
    SELECT id, country_region, province_state, admin2, max(date) AS last_date FROM seen GROUP BY ALL
), traits AS (
    SELECT DISTINCT id, fips, latitude, longitude, has_position FROM seen
), links AS (
    SELECT a.id, b.id AS other FROM traits AS a JOIN traits AS b USING (fips)
    UNION
    SELECT a.id, b.id
    FROM traits AS a JOIN traits AS b USING (latitude, longitude)
    WHERE a.has_position
), reached (id, other) AS (
    SELECT id, id FROM spellings
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT own.country_region, own.province_state, own.admin2, peer.country_region AS current_country,
       peer.province_state AS current_province, peer.admin2 AS current_admin2,
       count(*) OVER (PARTITION BY own.id) AS group_size
FROM reached
JOIN spellings AS own ON own.id = reached.id
JOIN spellings AS peer ON peer.id = reached.other
QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY peer.last_date DESC, peer.id) = 1
