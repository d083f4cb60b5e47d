"""DataFrame operators: selection, skew-safe joins, enrichment, reports, county placement, log and data-quality checks."""
