SELECT country_iso3, country_name, year, indicator_id, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observations o2
                   WHERE o2.country_iso3 IS NOT DISTINCT FROM o.country_iso3 AND o2.country_name IS NOT DISTINCT FROM o.country_name
                     AND o2.year IS NOT DISTINCT FROM o.year AND o2.indicator_id = o.indicator_id)) AS n_exact_repeats,
       count(CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL ELSE value END) AS n_values, min(CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL ELSE value END) AS min_value, max(CASE WHEN value IS NULL OR isnan(value) OR isinf(value) THEN NULL ELSE value END) AS max_value
FROM observations o
GROUP BY country_iso3, country_name, year, indicator_id HAVING count(*) >= 2
