SELECT file_name, count(staged.line_no) AS accepted_lines,
       count(*) FILTER (line_no > 1 AND staged.line_no IS NULL) AS rejected_lines,
       min(date) AS first_date, max(date) AS last_date
FROM mobility_csv
LEFT JOIN delivered_rows AS staged USING (file_name, line_no)
GROUP BY file_name
