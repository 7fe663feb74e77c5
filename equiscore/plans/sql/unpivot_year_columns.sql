SELECT source_file, line_no, GeoAreaName, Sex, CAST(substr(ycol, 2) AS INTEGER) AS year, raw,
       CASE WHEN regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM (FROM portal_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$'))))
