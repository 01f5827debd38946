WITH candidates AS (
    SELECT sub_region_1, sub_region_2, county_fips_code,
           regexp_replace(lower(trim(sub_region_2, ' ')), ' (county|parish|borough)$', '') AS a,
           regexp_replace(lower(trim(county_name, ' ')), ' (county|parish|borough)$', '') AS b
    FROM (
        SELECT DISTINCT sub_region_1, sub_region_2
        FROM mobility_raw
        WHERE country_region = 'United States' AND COLUMNS('sub_region') IS NOT NULL
    )
    LEFT JOIN (
        SELECT DISTINCT state_name, county_name, county_fips_code
        FROM county_rows
        JOIN postal_names ON state = postal_code
        WHERE county_fips_code > 0 AND county_name IS NOT NULL
    ) ON sub_region_1 = state_name
), measured AS (
    -- DuckDB counts edits in bytes, so the characters of a pair are first renamed to single bytes.
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(a, '.')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(b, '.')], '')
    ) AS edits
    FROM (SELECT *, list_distinct(regexp_extract_all(a || b, '.')) AS letters FROM candidates)
)
SELECT sub_region_1, sub_region_2, if(edits <= 2, county_fips_code, NULL) AS county_fips_code,
       if(edits <= 2, edits, NULL)::INT AS distance
FROM measured
QUALIFY row_number() OVER (
    PARTITION BY sub_region_1, sub_region_2 ORDER BY edits, measured.county_fips_code) = 1
