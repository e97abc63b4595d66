"""Demand reports, estimates and models built on the cleaned sales archive."""
