"""Data quality checks for issues hidden by lenient parsing: invalid cells, duplicates, unmatched keys, dropped rows."""
