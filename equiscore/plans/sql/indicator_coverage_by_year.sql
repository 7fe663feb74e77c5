SELECT indicator_id, year, count(*) AS n_rows, count(CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL ELSE value END) AS n_values,
       count(DISTINCT CASE WHEN CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL ELSE value END IS NOT NULL THEN country_iso3 END) AS n_countries
FROM observations
WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL) AND country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate) AND year IS NOT NULL
GROUP BY indicator_id, year
