SELECT date, state, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
FROM named_county_rows
GROUP BY date, state
