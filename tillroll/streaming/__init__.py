"""Structured Streaming jobs over incoming Parquet files.

Corrections can arrive years late, so no job sets a watermark or drops late data. Each job converges to the
same result regardless of arrival order, batch boundaries and restarts.
"""
