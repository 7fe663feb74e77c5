WITH tidy AS (
SELECT * FROM (
WITH alias_map AS (
    SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS name_key, count(DISTINCT area_code) AS n_codes,
           CASE WHEN count(DISTINCT area_code) = 1 THEN min(area_code) END AS area_code
    FROM area_aliases GROUP BY 1
)
SELECT p.Sex AS sex, a.area_code AS country_iso3, p.GeoAreaName AS country_name, CAST(substr(p.ycol, 2) AS INTEGER) AS year,
       CASE WHEN contains(regexp_extract(p.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(p.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(p.source_file, '[^/]*$') END AS indicator_id, CASE WHEN regexp_matches(regexp_replace(p.raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(p.raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
       CASE WHEN p.Units <> '' THEN p.Units END AS unit, 'UNESCO' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM (FROM portal_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$')))) p LEFT JOIN alias_map a ON a.name_key = lower(regexp_replace(p.GeoAreaName, '^\s+|\s+$', '', 'g'))
)
UNION ALL
SELECT * FROM (
SELECT l.SEX AS sex, l.REF_AREA AS country_iso3, l.LOCATION_NAME AS country_name,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS year,
       CASE WHEN contains(regexp_extract(l.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(l.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(l.source_file, '[^/]*$') END AS indicator_id, CASE WHEN regexp_matches(regexp_replace(l.OBS_VALUE, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.OBS_VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, c.unit AS unit, 'UNESCO' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM long_rows l LEFT JOIN indicator_catalog c ON c.indicator_id = CASE WHEN contains(regexp_extract(l.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(l.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(l.source_file, '[^/]*$') END
)
),
means AS (
    SELECT country_iso3, indicator_id, year,
           avg(value) FILTER (sex IN ('FEMALE', 'F')) AS female_value, avg(value) FILTER (sex IN ('MALE', 'M')) AS male_value
    FROM tidy
    WHERE isfinite(value) AND year IS NOT NULL
      AND country_iso3 IN (SELECT area_code FROM geo_areas WHERE NOT is_aggregate)
      AND indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE unit = 'percent')
    GROUP BY ALL
)
SELECT *, CASE WHEN male_value <> 0 THEN female_value / male_value END AS parity
FROM means
WHERE female_value IS NOT NULL AND male_value IS NOT NULL
