"""SimHash near-duplicate detection using exact, tiled fingerprint comparison."""

from hireledger.llm.simhash.fingerprints import fingerprint
from hireledger.llm.simhash.grouping import drop_simhash_duplicates, simhash_duplicates
from hireledger.llm.simhash.tiles import close_fingerprints

__all__ = [
    "close_fingerprints",
    "drop_simhash_duplicates",
    "fingerprint",
    "simhash_duplicates",
]
