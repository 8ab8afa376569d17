"""Substring deduplication, using a count-min sketch as a prefilter before exact grouping."""

from hireledger.llm.substrings.removal import remove_repeated_passages

__all__ = ["remove_repeated_passages"]
