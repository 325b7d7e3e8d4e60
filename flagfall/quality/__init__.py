"""Data quality monitors for issues that row-level rules can't detect. All take raw (bronze) rows and are read-only."""
