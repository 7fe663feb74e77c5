SELECT country_iso3, country_name, year, indicator_id, value FROM observations WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE bucket IS NOT NULL)
