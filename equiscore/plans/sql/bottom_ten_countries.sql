WITH cat AS (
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
dy AS (
    SELECT coalesce(max(CASE WHEN year BETWEEN 2015 AND 2024 THEN year END), max(year)) AS default_year FROM idx
),
year_rows AS (
    SELECT country_iso3, country_name, inequity_index,
           row_number() OVER (ORDER BY inequity_index ASC, country_iso3 DESC, country_name DESC) AS from_bottom
    FROM idx WHERE year = (SELECT default_year FROM dy)
)
SELECT CAST(row_number() OVER (ORDER BY inequity_index DESC, country_iso3, country_name) AS INTEGER) AS rank,
       country_iso3, country_name, inequity_index
FROM year_rows WHERE from_bottom <= 10
