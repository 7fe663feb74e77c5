SELECT o.country_iso3, o.country_name, o.year, o.indicator_id, o.value, c.bucket, c.alias, c.weight
FROM observations o JOIN indicator_catalog c ON c.indicator_id = o.indicator_id
