"""DataFrame-to-DataFrame steps: ordered scans, change-log state, as-of joins, windows."""
