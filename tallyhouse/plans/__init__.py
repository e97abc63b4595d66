"""Batch jobs, organized by domain.

Each package's modules contain the job logic: DataFrame transformations, and ``run_...``
functions that take input and output paths. The ``queries`` module runs them against a
directory of table snapshots.
"""
