"""SentencePiece encoding (via suffix-array matching) and decoding."""

from hireledger.llm.pieces.coding import decode_documents, encode_documents
from hireledger.llm.pieces.model import PieceModel, read_model

__all__ = ["PieceModel", "decode_documents", "encode_documents", "read_model"]
