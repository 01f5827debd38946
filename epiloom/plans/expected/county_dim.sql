SELECT DISTINCT county_fips_code, county_name FROM county_rows
