SELECT * FROM place_case_totals
