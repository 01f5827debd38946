SELECT * FROM covered_state_totals ORDER BY date DESC, state LIMIT 12
