WITH reported AS (
    SELECT o.country_iso3, o.indicator_id, o.year, avg(o.value) AS value
    FROM observations o
    WHERE o.indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL)
      AND o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
      AND o.year IS NOT NULL AND isfinite(o.value)
    GROUP BY ALL
),
pairs AS (
    SELECT a.indicator_id, a.year, sum(abs(a.value - b.value)) AS differences
    FROM reported a JOIN reported b ON a.indicator_id = b.indicator_id AND a.year = b.year
    GROUP BY ALL
),
means AS (SELECT indicator_id, year, count(*) AS n_countries, avg(value) AS mean_value, min(value) AS least FROM reported GROUP BY ALL)
SELECT indicator_id, year, n_countries, mean_value,
       CASE WHEN least >= 0 AND mean_value <> 0 THEN round(differences / (2 * n_countries * n_countries * mean_value), 9) END AS gini
FROM means JOIN pairs USING (indicator_id, year)
