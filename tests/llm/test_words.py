"""Test the vectorised helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import slice_by_bytes
from tallyhouse.llm.parts import serialize_arrays, deserialize_arrays
from tallyhouse.llm.words import split
from tests.llm.support import tokenize

FRAGMENTS = ["a", "A", "É", "\0", " ", "\n", "\xa0", "abcdefgh"]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    result = split(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert result.counts().tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(result.hashes()))
        == len(set(zip(words, result.hashes(), strict=True)))
    )


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None, database=None)
def test_slices_cover_all_texts_and_exceed_byte_limit_by_at_most_one_row(
    texts, max_bytes
):
    batches = [
        texts[row_slice] for row_slice in slice_by_bytes(pa.array(texts), max_bytes)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[:-1]).encode()) <= max_bytes for batch in batches)


def test_array_serialization_round_trip():
    arrays = {
        "matrix": np.arange(6.0).reshape(2, 3).T,
        "none": np.empty((2, 0), np.int32),
        "flag": np.array(True),
    }
    for name, values in deserialize_arrays(serialize_arrays(arrays)).items():
        np.testing.assert_array_equal(values, arrays[name], strict=True)
