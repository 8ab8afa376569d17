"""Batch jobs that combine operators and write tables. Each is safe to rerun if interrupted."""
