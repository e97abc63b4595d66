"""Individual job steps that run in isolation on a directory of captured tables.

Use them to inspect intermediate results when debugging a job's output.
They call the same functions as the full jobs.
"""
