SELECT country_iso3, country_name, year, indicator_id, value, unit, source, disagg_type, disagg_value, is_imputed, obs_status FROM observations WHERE country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
