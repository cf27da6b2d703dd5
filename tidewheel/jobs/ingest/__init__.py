"""Ingestion jobs that load raw topics and landing-zone files into typed, partitioned tables."""
