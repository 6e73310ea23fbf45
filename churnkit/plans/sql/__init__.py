"""Reference SQL (DuckDB dialect) for the stored-result jobs; see ``churnkit.reference``."""
