"""Table sources: typed scans, snapshot writers and stream readers."""
