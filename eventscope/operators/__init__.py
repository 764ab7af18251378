"""Reusable DataFrame operators, free of any one job's column names."""
