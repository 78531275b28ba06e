"""Purchase-event analytics on Spark: build replayable GMV snapshots and reports from change events."""

__version__ = "0.1.0"
