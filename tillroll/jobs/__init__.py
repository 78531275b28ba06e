"""Batch jobs that write tables.

No job deletes stored data. Jobs that update a table are idempotent, so reruns create no duplicates.
Jobs that write a copy fail if the target folder already exists.
"""
