WITH alias_map AS (
    SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS name_key, count(DISTINCT area_code) AS n_codes,
           CASE WHEN count(DISTINCT area_code) = 1 THEN min(area_code) END AS area_code
    FROM area_aliases GROUP BY 1
),
raw_rows AS (
    SELECT Country_Name AS name, Country_Code AS given_code FROM bulk_wide
    UNION ALL SELECT LOCATION_NAME, REF_AREA FROM long_rows
)
SELECT r.name, r.given_code, a.area_code AS resolved_code, count(*) AS n_rows
FROM raw_rows r JOIN alias_map a ON a.name_key = lower(regexp_replace(r.name, '^\s+|\s+$', '', 'g'))
WHERE r.given_code IS NOT NULL AND a.area_code IS NOT NULL AND a.area_code <> r.given_code
GROUP BY ALL
