WITH lines AS (
    SELECT source_file, 'portal' AS layout, count(*) AS n_lines FROM portal_wide GROUP BY 1
    UNION ALL SELECT source_file, 'bulk', count(*) FROM bulk_wide GROUP BY 1
    UNION ALL SELECT source_file, 'long', count(*) FROM long_rows GROUP BY 1
),
cells AS (
    SELECT source_file, raw FROM (FROM portal_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$'))))
    UNION ALL SELECT source_file, raw FROM (FROM bulk_wide UNPIVOT INCLUDE NULLS (raw FOR ycol IN (COLUMNS('^y[0-9]{4}$'))))
    UNION ALL SELECT source_file, OBS_VALUE FROM long_rows
),
classes AS (SELECT source_file, CASE WHEN raw IS NULL OR regexp_replace(raw, '^\s+|\s+$', '', 'g') = '' THEN 'empty' WHEN raw = '..' THEN 'marker'
                WHEN regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'numeric' ELSE 'junk' END AS k FROM cells)
SELECT l.source_file, l.layout, l.n_lines, count(*) AS n_cells,
       count(*) FILTER (WHERE k = 'empty') AS n_empty, count(*) FILTER (WHERE k = 'marker') AS n_marker,
       count(*) FILTER (WHERE k = 'numeric') AS n_numeric, count(*) FILTER (WHERE k = 'junk') AS n_junk
FROM lines l JOIN classes c ON c.source_file = l.source_file
GROUP BY l.source_file, l.layout, l.n_lines
