"""Tallyhouse: Spark jobs for a retailer's feeds, its wine list and its source code."""
