SELECT * FROM fresh_snapshot
