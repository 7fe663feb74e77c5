WITH f AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '[^/]*$') END AS stem,
           CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN lower(regexp_extract(path, '[^.]*$')) END AS suffix
    FROM landed_files WHERE starts_with(path, 'raw/unesco/')
),
folders AS (SELECT DISTINCT folder FROM f),
expected AS (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL AND source = 'UNESCO')
SELECT d.folder, e.indicator_id,
       EXISTS (SELECT 1 FROM f WHERE f.folder = d.folder AND f.stem = e.indicator_id AND f.suffix = 'xls') AS has_legacy
FROM folders d, expected e
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.folder = d.folder AND f.stem = e.indicator_id AND f.suffix IN ('xlsx', 'csv'))
