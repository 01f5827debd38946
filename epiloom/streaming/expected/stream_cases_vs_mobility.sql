SELECT update_id, updates.date, moves.country_region, confirmed, workplaces, residential
FROM (SELECT DISTINCT * FROM case_updates) AS updates
JOIN mobility_rows AS moves
    ON updates.date = moves.date
   AND if(updates.country_region = 'US', 'United States', updates.country_region)
       = moves.country_region
   AND province_state IS NOT DISTINCT FROM sub_region_1
   AND admin2 IS NOT DISTINCT FROM regexp_replace(sub_region_2, ' (County|Parish|Borough)$', '')
