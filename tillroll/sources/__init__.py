"""Table definitions, readers and job output tables."""
