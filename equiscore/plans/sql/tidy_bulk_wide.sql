SELECT b.Country_Code AS country_iso3, b.Country_Name AS country_name, CAST(substr(b.ycol, 2) AS INTEGER) AS year,
       b.Indicator_Code AS indicator_id, CASE WHEN regexp_matches(regexp_replace(b.raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(b.raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, c.unit AS unit, 'WorldBank' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM (FROM bulk_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$')))) b LEFT JOIN indicator_catalog c ON c.indicator_id = b.Indicator_Code
