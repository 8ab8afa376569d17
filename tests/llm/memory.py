"""Helper for asserting an upper bound on a kernel's peak memory usage."""

import tracemalloc
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def at_most_megabytes(limit: float) -> Iterator[None]:
    """Assert that peak Python and NumPy allocations in the block stay below `limit` MiB."""
    tracemalloc.start()
    try:
        yield
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / 2**20 < limit
