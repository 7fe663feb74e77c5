WITH h AS (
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
)
SELECT * FROM harmonized
),
o AS (
    SELECT country_iso3, country_name, year, indicator_id, value, unit, source, disagg_type, disagg_value, is_imputed, obs_status
    FROM observations
),
only_h AS (SELECT indicator_id, count(*) AS n FROM (SELECT * FROM h EXCEPT ALL SELECT * FROM o) GROUP BY 1),
only_o AS (SELECT indicator_id, count(*) AS n FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM h) GROUP BY 1),
all_h AS (SELECT indicator_id, count(*) AS n FROM h GROUP BY 1),
all_o AS (SELECT indicator_id, count(*) AS n FROM o GROUP BY 1)
SELECT indicator_id, coalesce(all_h.n, 0) AS n_harmonized, coalesce(all_o.n, 0) AS n_panel,
       coalesce(only_h.n, 0) AS n_only_harmonized, coalesce(only_o.n, 0) AS n_only_panel
FROM all_h FULL JOIN all_o USING (indicator_id) LEFT JOIN only_h USING (indicator_id) LEFT JOIN only_o USING (indicator_id)
