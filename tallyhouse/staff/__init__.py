"""Staff data: file ingestion from other offices, salary and sales reports, reporting hierarchy and staff tables."""
