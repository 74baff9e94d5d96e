"""Reusable relational operators the reports and jobs are built from."""
