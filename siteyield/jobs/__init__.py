"""Batch jobs that read from a warehouse, apply operators and publish the results."""
