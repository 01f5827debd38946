WITH cells AS (
    SELECT 'case_raw' AS table_name, *
    FROM (SELECT {is_text: typeof(COLUMNS(*)) = 'VARCHAR', value: COLUMNS(*)::VARCHAR}
          FROM case_raw)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'county_raw', *
    FROM (SELECT {is_text: typeof(COLUMNS(*)) = 'VARCHAR', value: COLUMNS(*)::VARCHAR}
          FROM county_raw)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mobility_raw', *
    FROM (SELECT {is_text: typeof(COLUMNS(*)) = 'VARCHAR', value: COLUMNS(*)::VARCHAR}
          FROM mobility_raw)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT 'case_raw' AS table_name, column_name FROM (DESCRIBE case_raw)
    UNION ALL
    SELECT 'county_raw', column_name FROM (DESCRIBE county_raw)
    UNION ALL
    SELECT 'mobility_raw', column_name FROM (DESCRIBE mobility_raw)
)
SELECT table_name, column_name, count(cell) AS row_count,
       count(cell) - count(cell.value) AS null_count, count(DISTINCT cell.value) AS distinct_count,
       max(if(cell.is_text, length(cell.value), NULL))::INT AS max_length
FROM names
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
