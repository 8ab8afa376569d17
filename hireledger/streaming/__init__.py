"""Structured Streaming jobs.

Each `start_*` function returns the running query. The query keeps its checkpoint and tables in the
given store and resumes from there without losing or duplicating rows. No job drops rows based on
processing time, so results are independent of arrival order and micro-batch boundaries.
"""
