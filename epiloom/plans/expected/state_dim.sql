SELECT DISTINCT state_fips_code, state FROM county_rows
