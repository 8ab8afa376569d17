"""Encode and decode documents. Both operations are a single scan with no shuffle.

Pieces never cross word boundaries, so the words in each batch are deduplicated before they are
concatenated and indexed. Token ids match those of the SentencePiece library.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hireledger.llm import arrays
from hireledger.llm.pieces.lattice import NO_PIECE, Lattice, Matcher, code_points
from hireledger.llm.pieces.model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    PieceModel,
)
from hireledger.llm.pieces.relaxation import UnigramRule, BpeRule, segment_long_word
from hireledger.llm.texts import from_utf8, map_texts, wrap_texts, to_utf8
from hireledger.session import add_package_to_workers

# Bytes of text per batch. Each distinct word is segmented once per batch.
_BATCH_BYTES = 5 * 2**20
# Characters per suffix array when encoding, and token ids per chunk when decoding.
_CHUNK_SIZE = 2**18
# Words with more characters than this are segmented individually, in chunks.
_LONG_WORD = 2**15


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, adding or replacing the `token_ids` and `lossless` columns.

    `lossless` is true if the ids decode back to the text. It is false only for text containing
    U+2581, which SentencePiece treats as a space. Unknown characters use byte fallback, and strings
    such as `<s>` are treated as plain text. Null text is treated as empty and produces no ids. Tied
    merges are applied leftmost first. Duplicate rows and other columns are preserved, and empty
    input returns no rows.
    """
    codec = codec_for(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        lossless = pc.equal(codec.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["token_ids", "lossless"])

    text = make_valid_utf8("text")
    encoded = map_texts(
        encode_batch, "token_ids array<int>, lossless boolean", text, _BATCH_BYTES
    )
    return docs.withColumns({name: encoded[name] for name in ("token_ids", "lossless")})


def decode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids`, adding or replacing the `text` column.

    A null list decodes to null. Control pieces and null ids are skipped. Invalid UTF-8 and
    out-of-vocabulary ids decode to U+FFFD. Duplicate rows and other columns are preserved.
    """
    add_package_to_workers(docs.sparkSession)
    codec = codec_for(model)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return docs.withColumn("text", decode("token_ids"))


class Codec:
    """Batch encoder and decoder backed by lookup tables precomputed from a model."""

    def __init__(self, model: PieceModel):
        self._prefix = " " if model.dummy_prefix else ""
        self._matcher = Matcher(model.normal_ids())
        self._rule = BpeRule(model) if model.algorithm == BPE else UnigramRule(model)
        surfaces = [*map(model.surface, range(len(model.texts))), "�".encode(), b""]
        self._invalid = len(surfaces) - 2
        self._missing = len(surfaces) - 1
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = np.array([*model.kinds, BYTE, CONTROL])
        byte_ids = sorted(
            np.flatnonzero(self._kinds[:-2] == BYTE), key=surfaces.__getitem__
        )
        self._byte_ids = np.array(byte_ids, np.int32)

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        words, word_counts = self._words(texts)
        if not len(words):
            return arrays.list_array(np.zeros(0, np.int32), word_counts)
        words = words.dictionary_encode()
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        chunks = arrays.slice_by_budget(
            np.where(lengths > _LONG_WORD, _CHUNK_SIZE, lengths), _CHUNK_SIZE
        )
        ids_by_word = pa.concat_arrays(
            [self._segment(words.dictionary[c], lengths[c]) for c in chunks]
        )
        ids = ids_by_word.take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(arrays.lengths_to_offsets(word_counts)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        chunks = arrays.slice_by_budget(lengths, _CHUNK_SIZE)
        texts = [
            text for chunk in chunks for text in self._texts(ids[chunk], lengths[chunk])
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))

    def _words(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return all words, including their leading spaces, and the word count of each text."""
        if pc.any(pc.match_substring_regex(texts, SPACE_MARK)).as_py():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = wrap_texts(texts, self._prefix, "")
        data, offsets = to_utf8(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = data == ord(" ")
        is_word_start = np.append(is_space & arrays.changes(is_space), True)
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        return from_utf8(data, starts), np.diff(np.searchsorted(starts, offsets))

    def _segment(self, words: pa.LargeStringArray, lengths: np.ndarray) -> pa.ListArray:
        data, _ = to_utf8(words)
        points = code_points(data.tobytes().decode())
        if lengths[0] > _LONG_WORD:
            starts, pieces = segment_long_word(
                self._matcher, self._rule.edge_rule(), points
            )
        else:
            lattice = Lattice(self._matcher, points, lengths)
            starts, pieces = lattice.path(self._rule.relax(lattice))

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        char_offsets, byte_counts = arrays.find_runs(data & 0xC0 != 0x80)
        unknown = starts[pieces == NO_PIECE]
        token_counts = np.zeros(len(points), np.int64)
        token_counts[starts], token_counts[unknown] = 1, byte_counts[unknown]
        ids = np.repeat(pieces, token_counts[starts])
        fallback_bytes = data[
            arrays.concat_ranges(char_offsets[unknown], byte_counts[unknown])
        ]
        ids[ids == NO_PIECE] = self._byte_ids[fallback_bytes]
        return arrays.list_array(ids, arrays.sums(token_counts, lengths))

    def _texts(self, id_lists: pa.ListArray, lengths: np.ndarray) -> Iterator[str]:
        raw_ids = id_lists.flatten()
        ids = raw_ids.fill_null(0).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._invalid), self._invalid, ids)
        ids[np.asarray(raw_ids.is_null())] = self._missing
        data, byte_offsets = to_utf8(self._surfaces.take(ids))
        text_offsets = byte_offsets[arrays.lengths_to_offsets(lengths)]
        # Strip the dummy prefix (a leading space) only if the first non-empty piece is NORMAL.
        first_nonempty = np.searchsorted(byte_offsets, text_offsets[:-1], "right") - 1
        may_have_prefix = (
            self._kinds[np.append(ids, self._missing)[first_nonempty]] == NORMAL
        )
        for start, end, strip_prefix in zip(
            text_offsets, text_offsets[1:], may_have_prefix
        ):
            text = data[start:end].tobytes().decode(errors="replace")
            yield text.removeprefix(self._prefix) if strip_prefix else text


@lru_cache(maxsize=2)
def codec_for(model: PieceModel) -> Codec:
    return Codec(model)
