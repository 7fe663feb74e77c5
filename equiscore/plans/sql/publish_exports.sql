SELECT 'inequity_index' AS table_name, (SELECT count(*) FROM (WITH cat AS (
    SELECT indicator_id, bucket, transform, weight FROM indicator_catalog WHERE bucket IS NOT NULL
),
rows_ AS (
    SELECT o.country_iso3, o.country_name, o.year, o.indicator_id, o.value, c.bucket, c.transform, c.weight,
           CASE WHEN o.value IS NULL OR isnan(o.value) OR isinf(o.value) THEN NULL
                WHEN c.transform = 'parity' THEN 1 - abs(o.value - 1)
                ELSE o.value END AS x
    FROM observations o JOIN cat c ON c.indicator_id = o.indicator_id 
    WHERE o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
),
stats AS (
    SELECT indicator_id, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value
    FROM rows_ GROUP BY indicator_id
),
normed AS (
    SELECT r.*,
           CASE WHEN s.n_values < 2 OR s.min_value = s.max_value THEN 0.0
                WHEN r.x IS NULL THEN NULL
                WHEN r.transform = 'lower' THEN 1 - (r.x - s.min_value) / (s.max_value - s.min_value)
                ELSE (r.x - s.min_value) / (s.max_value - s.min_value) END AS norm
    FROM rows_ r JOIN stats s ON s.indicator_id = r.indicator_id
),
kept AS (
    SELECT * FROM normed
    WHERE norm IS NOT NULL AND country_iso3 IS NOT NULL AND country_name IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2015 AND 2024
),
bs AS (
    SELECT country_iso3, country_name, year, bucket, avg(norm) AS bucket_score, max(weight) AS weight
    FROM kept GROUP BY country_iso3, country_name, year, bucket
),
idx AS (
    SELECT country_iso3, country_name, year, sum(bucket_score * weight) / sum(weight) AS inequity_index
    FROM bs GROUP BY country_iso3, country_name, year HAVING count(*) >= 2
)
SELECT country_iso3 AS ISO3, country_name AS Country, year AS Year, round_even(inequity_index * 1000, 0) / 1000 AS InequityIndex
FROM idx)) AS n_rows
UNION ALL
SELECT 'inequity_index_latest' AS table_name, (SELECT count(*) FROM (WITH cat AS (
    SELECT indicator_id, bucket, transform, weight FROM indicator_catalog WHERE bucket IS NOT NULL
),
rows_ AS (
    SELECT o.country_iso3, o.country_name, o.year, o.indicator_id, o.value, c.bucket, c.transform, c.weight,
           CASE WHEN o.value IS NULL OR isnan(o.value) OR isinf(o.value) THEN NULL
                WHEN c.transform = 'parity' THEN 1 - abs(o.value - 1)
                ELSE o.value END AS x
    FROM observations o JOIN cat c ON c.indicator_id = o.indicator_id 
    WHERE o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
),
stats AS (
    SELECT indicator_id, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value
    FROM rows_ GROUP BY indicator_id
),
normed AS (
    SELECT r.*,
           CASE WHEN s.n_values < 2 OR s.min_value = s.max_value THEN 0.0
                WHEN r.x IS NULL THEN NULL
                WHEN r.transform = 'lower' THEN 1 - (r.x - s.min_value) / (s.max_value - s.min_value)
                ELSE (r.x - s.min_value) / (s.max_value - s.min_value) END AS norm
    FROM rows_ r JOIN stats s ON s.indicator_id = r.indicator_id
),
kept AS (
    SELECT * FROM normed
    WHERE norm IS NOT NULL AND country_iso3 IS NOT NULL AND country_name IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2015 AND 2024
),
bs AS (
    SELECT country_iso3, country_name, year, bucket, avg(norm) AS bucket_score, max(weight) AS weight
    FROM kept GROUP BY country_iso3, country_name, year, bucket
),
idx AS (
    SELECT country_iso3, country_name, year, sum(bucket_score * weight) / sum(weight) AS inequity_index
    FROM bs GROUP BY country_iso3, country_name, year HAVING count(*) >= 2
),
ex AS (SELECT country_iso3 AS ISO3, country_name AS Country, year AS Year, round_even(inequity_index * 1000, 0) / 1000 AS InequityIndex FROM idx)
SELECT ISO3, Country, Year, InequityIndex FROM ex
QUALIFY row_number() OVER (PARTITION BY ISO3 ORDER BY Year DESC, Country ASC) = 1)) AS n_rows
UNION ALL
SELECT 'indicators_long' AS table_name, (SELECT count(*) FROM (SELECT o.country_iso3 AS ISO3, o.country_name AS Country, o.year AS Year, c.bucket AS Bucket,
       c.alias AS Indicator, o.indicator_id AS IndicatorID,
       CASE WHEN isnan(o.value) THEN NULL ELSE round_even(o.value * 1000, 0) / 1000 END AS Value
FROM observations o JOIN indicator_catalog c ON c.indicator_id = o.indicator_id AND c.bucket IS NOT NULL
WHERE o.country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate) AND o.year BETWEEN 2010 AND 2024)) AS n_rows
UNION ALL
SELECT 'coverage' AS table_name, (SELECT count(*) FROM (SELECT country_iso3 AS ISO3, country_name AS Country, year AS Year, count(*) AS AvailableIndicators
FROM observations
WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL) AND country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate) AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL)) AS n_rows
