SELECT o.country_iso3 AS ISO3, o.country_name AS Country, o.year AS Year, c.bucket AS Bucket,
       c.alias AS Indicator, o.indicator_id AS IndicatorID,
       CASE WHEN isnan(o.value) THEN NULL ELSE round_even(o.value * 1000, 0) / 1000 END AS Value
FROM observations o JOIN indicator_catalog c ON c.indicator_id = o.indicator_id AND c.bucket IS NOT NULL
WHERE o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate) AND o.year BETWEEN 2010 AND 2024
