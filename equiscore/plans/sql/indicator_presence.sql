SELECT country_iso3, country_name, year, indicator_id,
       bool_or(value IS NOT NULL AND NOT isnan(value)) AS has_value
FROM observations
WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL) AND country_iso3 IS NOT NULL AND country_name IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
