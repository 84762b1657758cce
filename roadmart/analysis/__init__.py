"""Analyses of stored readings and the ingestion pipeline."""
