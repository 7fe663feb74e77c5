WITH alias_map AS (
    SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS name_key, count(DISTINCT area_code) AS n_codes,
           CASE WHEN count(DISTINCT area_code) = 1 THEN min(area_code) END AS area_code
    FROM area_aliases GROUP BY 1
), names AS (
    SELECT name, sum(n) AS n_rows FROM (
        SELECT GeoAreaName AS name, count(*) AS n FROM portal_wide GROUP BY 1
        UNION ALL SELECT LOCATION_NAME, count(*) FROM long_rows GROUP BY 1
        UNION ALL SELECT Country_Name, count(*) FROM bulk_wide GROUP BY 1
    ) WHERE name IS NOT NULL GROUP BY name
)
SELECT n.name, a.area_code FROM names n LEFT JOIN alias_map a ON a.name_key = lower(regexp_replace(n.name, '^\s+|\s+$', '', 'g'))
