-- The delivered lines that are RFC 4180 records, with their unquoted fields.
SELECT *, [
    if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
    FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
] AS fields
FROM mobility_csv
WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
