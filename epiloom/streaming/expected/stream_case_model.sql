SELECT DISTINCT update_id,
       fingerprint(coalesce(province_state, '') || country_region) AS location_id,
       date, confirmed, deaths, recovered, active
FROM case_updates
