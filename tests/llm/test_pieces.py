"""Test tokenization for parity with the SentencePiece library and round-trip correctness."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hireledger.llm import queries
from hireledger.llm.pieces import (
    PieceModel,
    coding,
    decode_documents,
    encode_documents,
    relaxation,
)
from hireledger.llm.pieces.coding import codec_for
from hireledger.llm.pieces.lattice import suffix_array
from hireledger.llm.texts import to_contiguous_strings
from hireledger.sources.literals import create_literal_df
from tests.comparing import assert_same_rows, read_parquet_records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.llm.memory import at_most_megabytes

FRAGMENTS = [
    *"aeinrst  \n\r=-.0é▁日本\x00🫠",
    "the",
    "ing",
    "tion",
    "    ",
    "<s>",
    "<0x0A>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
# When appended to a model file, these set the algorithm to unigram or disable byte fallback.
AS_UNIGRAM = b"\x12\x02\x18\x01"
WITHOUT_BYTES = b"\x12\x03\x98\x02\x00"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.parse(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


def test_sample_token_ids_match_sentencepiece(spark, sample, library):
    expected = []
    for row in read_parquet_records(sample, "documents"):
        ids = library.encode(row["text"])
        encoded = {"n_tokens": len(ids), "token_ids": ids, "lossless": True}
        expected.append({"doc_id": row["doc_id"], **encoded})
    assert_same_rows(queries.document_tokens(spark, sample), expected)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_token_ids_match_sentencepiece_for_arbitrary_text(model, library, texts):
    ids = codec_for(model).encode(to_contiguous_strings(pa.array(texts)))
    assert ids.to_pylist() == library.encode(texts)
    assert codec_for(model).decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_large_batches_of_concatenated_pieces_match_sentencepiece(model, library):
    rng = random.Random(0)
    pieces = [*model.normal_ids()]
    texts = [*pieces, *("".join(rng.choices(pieces, k=3)) for _ in range(20_000))]
    texts += ["".join(rng.choices(FRAGMENTS, k=20)) for _ in range(5000)]
    texts += [
        f"{char * count}{suffix}"
        for char in " -=*a"
        for count in range(70)
        for suffix in "xy.1"
    ]
    assert codec_for(model).encode(
        to_contiguous_strings(pa.array(texts))
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("character", " -")
def test_encodes_five_megabyte_character_run_in_bounded_memory(
    model, library, character
):
    codec = codec_for(model)
    text = f"a {character * 5_000_003}z"
    with at_most_megabytes(300):
        ids = codec.encode(to_contiguous_strings(pa.array([text])))
    assert ids.to_pylist() == [library.encode(text)]


@pytest.mark.parametrize("ending", [b"", AS_UNIGRAM], ids=["merges", "unigram"])
def test_long_word_token_ids_are_independent_of_chunk_size(
    model_file, monkeypatch, ending
):
    codec = codec_for(PieceModel.parse(model_file + ending))
    rng = random.Random(1)
    non_space_fragments = [fragment for fragment in FRAGMENTS if fragment.strip(" ▁")]
    texts = [
        "".join(rng.choices(non_space_fragments, k=60)),
        generate_prose(1, 30).replace(" ", ""),
        "=" * 90,
        " " * 77,
    ]
    texts = to_contiguous_strings(pa.array([f"short {text} words" for text in texts]))
    unchunked_ids = codec.encode(texts)
    monkeypatch.setattr(coding, "_LONG_WORD", 10)
    for chunk_size in 7, 40:
        monkeypatch.setattr(relaxation, "_STRETCH", chunk_size)
        assert codec.encode(texts) == unchunked_ids


def test_unigram_model_selects_highest_scoring_segmentation(model_file):
    model = PieceModel.parse(model_file + AS_UNIGRAM)
    scores = {text: model.scores[id_] for text, id_ in model.normal_ids().items()} | {
        "\n": 0
    }

    @cache
    def get_best_score(text):
        prefixes = (
            text[:end] for end in range(1, len(text) + 1) if text[:end] in scores
        )
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    texts = [generate_prose(seed, 4) + "\n" for seed in range(500)]
    ids = codec_for(model).encode(to_contiguous_strings(pa.array(texts)))
    assert codec_for(model).decode(ids).to_pylist() == texts
    for text, token_ids in zip(texts, ids.to_pylist()):
        assert sum(model.scores[id_] for id_ in token_ids) == get_best_score(f" {text}")


@pytest.mark.parametrize("alphabet", [2, 3000])
def test_suffix_array_is_sorted_to_requested_depth(alphabet):
    symbols = np.tile(np.random.default_rng(0).integers(alphabet, size=900), 3)
    prefixes = [
        [*symbols[start : start + 70], *[0] * 70][:70]
        for start in suffix_array(symbols, 70)
    ]
    assert prefixes == sorted(prefixes)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [*EDGE_CASE_ROWS, (1, "a▁b")]
    encoded = encode_documents(documents(spark, rows), model)
    result = decode_documents(encoded, model).select(
        "doc_id", "text", "token_ids", "lossless"
    )
    expected = [
        {
            "doc_id": doc_id,
            "text": (text or "").replace("▁", " "),
            "token_ids": library.encode(text or ""),
            "lossless": doc_id != 1,
        }
        for doc_id, text in rows
    ]
    assert_same_rows(result, expected)
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_decode_handles_special_and_invalid_token_ids(spark, model, library):
    word_id = library.encode("word")[0]
    lead_byte_id = 3 + 0xC3
    space_id = 3 + 0x20
    sequences = [
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [lead_byte_id, word_id],
        [space_id, word_id],
    ]
    rows = [(ids,) for ids in [*sequences, None, [None, word_id], [-1, 10**6]]]
    decoded = decode_documents(
        create_literal_df(spark, rows, "token_ids array<int>"), model
    )
    expected = [*map(library.decode, sequences), None, "word", "��"]
    assert [row.text for row in decoded.collect()] == expected


def test_rejects_model_without_byte_fallback(model_file):
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(model_file + WITHOUT_BYTES)
