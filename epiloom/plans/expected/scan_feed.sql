SELECT * FROM county_raw
