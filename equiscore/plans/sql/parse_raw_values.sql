WITH cells AS (
    SELECT raw FROM (FROM portal_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$'))))
    UNION ALL SELECT raw FROM (FROM bulk_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$'))))
    UNION ALL SELECT OBS_VALUE FROM long_rows
)
SELECT DISTINCT raw, CASE WHEN regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value FROM cells WHERE raw IS NOT NULL
