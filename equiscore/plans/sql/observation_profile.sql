SELECT o.indicator_id, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE isnan(value)) AS n_nan_value,
       count(*) FILTER (WHERE isinf(value)) AS n_infinite_value,
       count(*) FILTER (WHERE year IS NULL) AS n_null_year,
       count(*) FILTER (WHERE country_iso3 IS NULL) AS n_null_code,
       count(*) FILTER (WHERE country_iso3 IS NULL OR country_iso3 NOT IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)) AS n_non_country,
       min(year) AS min_year, max(year) AS max_year,
       o.indicator_id IN (SELECT indicator_id FROM indicator_catalog) AS in_catalog
FROM observations o GROUP BY o.indicator_id
