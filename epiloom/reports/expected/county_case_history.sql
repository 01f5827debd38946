SELECT * FROM named_county_rows
