-- All pairs of counties at most 10 km apart, including each county with itself.
WITH positions AS (
    SELECT fips, radians(latitude) AS north, radians(longitude) AS east
    FROM coded_cases
    WHERE fips IS NOT NULL AND has_position
    QUALIFY row_number() OVER (
        PARTITION BY fips ORDER BY date DESC, latitude DESC, longitude DESC) = 1
)
SELECT a.fips, b.fips AS neighbour
FROM positions AS a
JOIN positions AS b ON b.north BETWEEN a.north - 0.002 AND a.north + 0.002
WHERE 2 * 6371 * asin(least(1, sqrt(
    sin((a.north - b.north) / 2) ** 2
    + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) <= 10
