"""Reports, keyed metrics, batch operations, change rules and scheduled jobs."""
