"""Tests for word tokenization, hashing and batch slicing against a pure Python reference."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm import arrays
from hireledger.llm.texts import Words, to_contiguous_strings, text_slices
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("aaaaaaaB \t\n\r\x00\x1c\xa0é😀", max_size=60), min_size=1
)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_hashes_and_ids_map_one_to_one_to_words(texts):
    words = Words(to_contiguous_strings(pa.array(texts, pa.string())))
    expected = list(map(brute_force.words, texts))
    all_words = [word for text in expected for word in text]
    joined = words.joined(np.arange(len(all_words)), words.counts)
    assert joined.to_pylist() == [" ".join(text) for text in expected]
    for keys in words.hashes(), words.ids():
        assert len(set(zip(all_words, keys))) == len(set(all_words)) == len(set(keys))


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_batch_slicing_preserves_all_texts(texts):
    batch = pa.array(texts, pa.string())
    slices = [
        pc.ascii_lower(to_contiguous_strings(batch[rows]))
        for rows in text_slices(batch, budget=600)
    ]
    assert pa.concat_arrays(slices).to_pylist() == list(map(brute_force.folded, texts))


def test_oversized_item_gets_its_own_slice():
    slices = arrays.slice_by_budget(np.array([2, 3, 9, 1, 0, 4, 1]), budget=5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
