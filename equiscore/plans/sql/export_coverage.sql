SELECT country_iso3 AS ISO3, country_name AS Country, year AS Year, count(*) AS AvailableIndicators
FROM observations
WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL) AND country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate) AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
