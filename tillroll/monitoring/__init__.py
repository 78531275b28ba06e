"""Ingestion, daily run and business metrics for monitoring and alerting."""
