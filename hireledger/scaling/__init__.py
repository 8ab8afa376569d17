"""Exact window functions, ranks, quantiles and connected components for groups of any size."""
