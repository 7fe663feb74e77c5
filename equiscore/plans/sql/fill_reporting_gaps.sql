WITH reported AS (
    SELECT o.country_iso3, o.indicator_id, o.year, avg(o.value) AS value
    FROM observations o
    WHERE o.indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL)
      AND o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
      AND o.year IS NOT NULL AND isfinite(o.value)
    GROUP BY ALL
),
wanted AS (
    SELECT country_iso3, indicator_id, CAST(y.year AS INTEGER) AS year
    FROM (SELECT country_iso3, indicator_id, min(year) AS first, max(year) AS last FROM reported GROUP BY ALL) p
    JOIN range(2015, 2025) y(year) ON y.year BETWEEN p.first AND p.last
),
near AS (
    SELECT w.*, (SELECT max(r.year) FROM reported r WHERE r.country_iso3 = w.country_iso3 AND r.indicator_id = w.indicator_id AND r.year <= w.year) AS before,
           (SELECT min(r.year) FROM reported r WHERE r.country_iso3 = w.country_iso3 AND r.indicator_id = w.indicator_id AND r.year >= w.year) AS after
    FROM wanted w
)
SELECT n.country_iso3, n.indicator_id, n.year,
       CASE WHEN n.before = n.year THEN b.value
            ELSE b.value + (a.value - b.value) * (n.year - n.before) / (n.after - n.before) END AS value,
       n.before <> n.year AS is_imputed
FROM near n
JOIN reported b ON b.country_iso3 = n.country_iso3 AND b.indicator_id = n.indicator_id AND b.year = n.before
JOIN reported a ON a.country_iso3 = n.country_iso3 AND a.indicator_id = n.indicator_id AND a.year = n.after
