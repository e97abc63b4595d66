"""Ingestion of CSV exports and maintenance of the loaded tables."""
