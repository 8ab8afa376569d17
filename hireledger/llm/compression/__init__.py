"""Product quantisation: encode each subvector as one byte, using codebooks fitted on all rows."""

from hireledger.llm.compression.codebooks import Codebooks, Compressed, compress_vectors

__all__ = ["Codebooks", "Compressed", "compress_vectors"]
