SELECT l.REF_AREA AS country_iso3, l.LOCATION_NAME AS country_name,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND abs(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 2147483648 THEN CAST(CASE WHEN regexp_matches(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.TIME_PERIOD, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS year,
       CASE WHEN contains(regexp_extract(l.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(l.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(l.source_file, '[^/]*$') END AS indicator_id, CASE WHEN regexp_matches(regexp_replace(l.OBS_VALUE, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(l.OBS_VALUE, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, c.unit AS unit, 'UNESCO' AS source,
       CAST(NULL AS VARCHAR) AS disagg_type, CAST(NULL AS VARCHAR) AS disagg_value, false AS is_imputed,
       CAST(NULL AS VARCHAR) AS obs_status
FROM long_rows l LEFT JOIN indicator_catalog c ON c.indicator_id = CASE WHEN contains(regexp_extract(l.source_file, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(l.source_file, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(l.source_file, '[^/]*$') END
