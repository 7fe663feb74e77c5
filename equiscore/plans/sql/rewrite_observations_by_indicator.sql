SELECT indicator_id, count(*) AS n_rows FROM observations GROUP BY indicator_id
