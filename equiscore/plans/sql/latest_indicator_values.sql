WITH usable AS (
    SELECT country_iso3, indicator_id, year, value FROM observations
    WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL) AND country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate) AND year IS NOT NULL AND CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL ELSE value END IS NOT NULL
),
latest AS (SELECT country_iso3, indicator_id, max(year) AS latest_year FROM usable GROUP BY ALL)
SELECT l.country_iso3, l.indicator_id, l.latest_year, avg(u.value) AS value, count(*) AS n_values
FROM latest l JOIN usable u ON u.country_iso3 = l.country_iso3 AND u.indicator_id = l.indicator_id AND u.year = l.latest_year
GROUP BY ALL
