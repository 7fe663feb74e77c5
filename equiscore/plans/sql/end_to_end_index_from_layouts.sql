WITH alias_map AS (
    SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS name_key, count(DISTINCT area_code) AS n_codes,
           CASE WHEN count(DISTINCT area_code) = 1 THEN min(area_code) END AS area_code
    FROM area_aliases GROUP BY 1
),
harmonized AS (
SELECT a.area_code AS country_iso3, p.GeoAreaName AS country_name, CAST(substr(p.ycol, 2) AS INTEGER) AS year,
       CASE WHEN contains(regexp_extract(p.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(p.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(p.source_file, '[^/]*$') END AS indicator_id, CASE WHEN regexp_matches(regexp_replace(p.raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(p.raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
       CASE WHEN p.Units <> '' THEN p.Units END AS unit, 'UNESCO' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM (FROM portal_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$')))) p LEFT JOIN alias_map a ON a.name_key = lower(regexp_replace(p.GeoAreaName, '^\s+|\s+$', '', 'g'))
UNION ALL
SELECT b.Country_Code AS country_iso3, b.Country_Name AS country_name, CAST(substr(b.ycol, 2) AS INTEGER) AS year,
       b.Indicator_Code AS indicator_id, CASE WHEN regexp_matches(regexp_replace(b.raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(b.raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, c.unit AS unit, 'WorldBank' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM (FROM bulk_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$')))) b LEFT JOIN indicator_catalog c ON c.indicator_id = b.Indicator_Code
UNION ALL
SELECT l.REF_AREA AS country_iso3, l.LOCATION_NAME AS country_name,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS year,
       CASE WHEN contains(regexp_extract(l.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(l.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(l.source_file, '[^/]*$') END AS indicator_id, CASE WHEN regexp_matches(regexp_replace(l.OBS_VALUE, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.OBS_VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, c.unit AS unit, 'UNESCO' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM long_rows l LEFT JOIN indicator_catalog c ON c.indicator_id = CASE WHEN contains(regexp_extract(l.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(l.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(l.source_file, '[^/]*$') END
),
cat AS (
    SELECT indicator_id, bucket, transform, weight FROM indicator_catalog WHERE bucket IS NOT NULL
),
rows_ AS (
    SELECT o.country_iso3, o.country_name, o.year, o.indicator_id, o.value, c.bucket, c.transform, c.weight,
           CASE WHEN o.value IS NULL OR isnan(o.value) OR isinf(o.value) THEN NULL
                WHEN c.transform = 'parity' THEN 1 - abs(o.value - 1)
                ELSE o.value END AS x
    FROM harmonized o JOIN cat c ON c.indicator_id = o.indicator_id 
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
SELECT * FROM idx
