"""DataFrame operators: reshaping, area resolution, scoring, coverage, quality and exports."""
