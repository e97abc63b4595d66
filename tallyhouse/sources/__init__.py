"""Readers and parsers that convert each feed's raw lines or messages into typed columns."""
