"""Column helpers shared by the jobs (money rounding, normalisation, dates)."""
