"""Batch jobs that read inputs, run the plans, validate and report on the results, and write tables."""
