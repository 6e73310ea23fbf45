"""Reference SQL (DuckDB dialect) for the operator queries; see ``churnkit.reference``."""
