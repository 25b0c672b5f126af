"""DataFrame-to-DataFrame operators: quality audits, household, brand,
promotion and clustering analytics."""
