"""Rule-based data quality checks, scoring and table profiling."""
