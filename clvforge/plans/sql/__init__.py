"""DuckDB statements for the publishing jobs: the row counts they must report."""
