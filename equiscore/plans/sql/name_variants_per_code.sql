SELECT o.country_iso3, g.short_name, count(DISTINCT o.country_name) AS n_names,
       list_sort(list(DISTINCT o.country_name)) AS names, count(*) AS n_rows
FROM observations o JOIN geo_areas g ON g.area_code = o.country_iso3 AND NOT g.is_aggregate
WHERE o.country_name IS NOT NULL
GROUP BY o.country_iso3, g.short_name
