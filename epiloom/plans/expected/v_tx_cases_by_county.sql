SELECT * FROM texas_county_rows
