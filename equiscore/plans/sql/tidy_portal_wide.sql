WITH alias_map AS (
    SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS name_key, count(DISTINCT area_code) AS n_codes,
           CASE WHEN count(DISTINCT area_code) = 1 THEN min(area_code) END AS area_code
    FROM area_aliases GROUP BY 1
)
SELECT a.area_code AS country_iso3, p.GeoAreaName AS country_name, CAST(substr(p.ycol, 2) AS INTEGER) AS year,
       CASE WHEN contains(regexp_extract(p.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(p.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(p.source_file, '[^/]*$') END AS indicator_id, CASE WHEN regexp_matches(regexp_replace(p.raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(p.raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
       CASE WHEN p.Units <> '' THEN p.Units END AS unit, 'UNESCO' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM (FROM portal_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$')))) p LEFT JOIN alias_map a ON a.name_key = lower(regexp_replace(p.GeoAreaName, '^\s+|\s+$', '', 'g'))
