SELECT county_fips_code, county_name, state, state_fips_code, date, confirmed_cases, deaths
FROM county_raw
