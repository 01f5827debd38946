SELECT * FROM covered_state_totals
