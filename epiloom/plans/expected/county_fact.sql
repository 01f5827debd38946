SELECT county_fips_code, state_fips_code, date, confirmed_cases, deaths FROM county_rows
