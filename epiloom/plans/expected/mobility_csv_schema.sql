WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field
    FROM csv_records
), filled AS (
    SELECT *,
           regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS whole,
           regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS number,
           len(field) = 10 AND try_cast(field AS DATE)::VARCHAR IS NOT DISTINCT FROM field AS dated
    FROM cells
    WHERE line_no > 1 AND field <> ''
)
SELECT file_name, field_no, head.field AS column_name,
       CASE WHEN bool_and(whole) THEN 'bigint'
            WHEN bool_and(number) THEN 'double'
            WHEN bool_and(dated) THEN 'date'
            ELSE 'string' END AS detected_type,
       count(filled.field) AS filled_values
FROM cells AS head
LEFT JOIN filled USING (file_name, width, field_no)
WHERE head.line_no = 1
GROUP BY file_name, field_no, head.field
