"""Near-duplicate detection using MinHash, sequential Bayesian pruning and exact verification."""

from hireledger.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    near_duplicates,
)
from hireledger.llm.near_duplicates.minhash import Resemblance

__all__ = ["Resemblance", "drop_near_duplicates", "near_duplicates"]
