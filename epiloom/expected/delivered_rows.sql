-- The lines after a header that are well-typed mobility records.
SELECT file_name, line_no, delivered_at,
       nullif(fields[1], '') AS country_region_code,
       nullif(fields[2], '') AS country_region,
       nullif(fields[3], '') AS sub_region_1,
       nullif(fields[4], '') AS sub_region_2,
       try_cast(fields[5] AS DATE) AS date,
       try_cast(fields[6] AS BIGINT) AS retail_and_recreation_percent_change_from_baseline,
       try_cast(fields[7] AS BIGINT) AS grocery_and_pharmacy_percent_change_from_baseline,
       try_cast(fields[8] AS BIGINT) AS parks_percent_change_from_baseline,
       try_cast(fields[9] AS BIGINT) AS transit_stations_percent_change_from_baseline,
       try_cast(fields[10] AS BIGINT) AS workplaces_percent_change_from_baseline,
       try_cast(fields[11] AS BIGINT) AS residential_percent_change_from_baseline
FROM csv_records
WHERE line_no > 1
  AND len(fields) = 11
  AND (fields[5] = '' OR (len(fields[5]) = 10 AND try_cast(fields[5] AS DATE)::VARCHAR = fields[5]))
  AND list_bool_and([
      field = '' OR (regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL)
      FOR field IN fields[6:11]
  ])
