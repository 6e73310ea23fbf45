"""Reference SQL (DuckDB dialect) for the feed queries; see ``churnkit.reference``."""
