SELECT date, sum(COLUMNS('confirmed|deaths|recovered|active'))::BIGINT
FROM placed_cases
WHERE province_state = 'Texas' OR contains(province_state, 'TX')
GROUP BY date
