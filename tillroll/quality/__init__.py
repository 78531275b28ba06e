"""Data quality checks for individual sources, cross-source consistency and the snapshot history."""
