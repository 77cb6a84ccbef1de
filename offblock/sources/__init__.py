"""I/O for tables, raw CSV files, lookup files, models and scratch storage."""
