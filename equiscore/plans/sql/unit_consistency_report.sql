SELECT o.indicator_id, o.unit, c.unit AS catalog_unit, count(*) AS n_rows,
       coalesce(o.unit = c.unit, false) AS matches
FROM observations o JOIN indicator_catalog c ON c.indicator_id = o.indicator_id
GROUP BY o.indicator_id, o.unit, c.unit
