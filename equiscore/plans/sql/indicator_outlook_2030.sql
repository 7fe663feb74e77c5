WITH reported AS (
    SELECT o.country_iso3, o.indicator_id, o.year, avg(o.value) AS value
    FROM observations o
    WHERE o.indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL)
      AND o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
      AND o.year IS NOT NULL AND isfinite(o.value)
    GROUP BY ALL
),
fits AS (
    SELECT country_iso3, indicator_id, count(*) AS n_years, max(year) AS last_year, arg_max(value, year) AS last_value,
           avg(year) AS mean_year, avg(value) AS mean_value, regr_slope(value, year) AS slope
    FROM reported WHERE year BETWEEN 2015 AND 2024 GROUP BY ALL
)
SELECT country_iso3, indicator_id, n_years, last_year, last_value,
       round(round(mean_value + slope * (2030 - mean_year), 9), 6) AS projected_value
FROM fits WHERE n_years >= 2
