"""Writers: CSV exports and tables."""
