SELECT *
FROM texas_county_rows
ORDER BY date DESC NULLS LAST, county NULLS FIRST, confirmed NULLS FIRST, deaths NULLS FIRST
LIMIT 12
