WITH f AS (
    SELECT file_id, path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '[^/]*$') END AS stem,
           CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN lower(regexp_extract(path, '[^.]*$')) END AS suffix
    FROM landed_files WHERE starts_with(path, 'raw/unesco/')
)
SELECT folder, stem, file_id, path FROM f WHERE suffix IN ('xlsx', 'csv')
QUALIFY row_number() OVER (PARTITION BY folder, stem ORDER BY CASE suffix WHEN 'xlsx' THEN 0 ELSE 1 END, path, file_id) = 1
