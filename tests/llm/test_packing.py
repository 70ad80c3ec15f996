"""Test sequence packing: check placement against brute force and verify that every token round-trips exactly."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    table,
)

FRAGMENTS = [
    "Word",
    "J",
    "\u030c",
    ".",
    ",",
    "'s",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "<|endoftext|>",
    "é",
    "×",
    "7",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return Encoder(tokenizer_json, remembered_ids=300), Tokenizer.from_str(
        tokenizer_json
    )


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


def test_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    packer = packing.SumOfSquaresPacker(20)
    fill_levels = Counter()

    def compute_placement_cost(bin_id, length):
        level_counts = Counter(
            level
            for level in (fill_levels + Counter({bin_id: length})).values()
            if level < 20
        )
        return sum(count**2 for count in level_counts.values())

    for _ in range(400):
        length = rng.randint(1, 20)
        candidates = [
            bin_id
            for bin_id in [*fill_levels, "new"]
            if fill_levels[bin_id] + length <= 20
        ]
        bin_id, offset = packer.place(length)
        assert offset == fill_levels[bin_id] <= 20 - length
        assert compute_placement_cost(bin_id, length) == min(
            compute_placement_cost(candidate, length) for candidate in candidates
        )
        fill_levels[bin_id] += length


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError, match="does not fit"):
        packing.SumOfSquaresPacker(8).place(9)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    tokenizer_json = read_tokenizer(queries.TOKENIZER)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = Counter()
    actual = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, tuple(ids[start : start + 512]))
            for start in range(0, len(ids), 512)
        )

    packed = packing.pack_documents(
        make_edge_case_documents(spark), tokenizer_json, end_id=1, window=512
    )
    for sequence in packing.assemble_sequences(packed, pad_id=7, window=512).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (512 - sequence.n_tokens)
        actual.update(
            (p.doc_id, p.start, tuple(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    assert actual == expected


def test_layout_is_independent_of_partitioning(spark):
    pieces = spark.range(2000).selectExpr(
        "id AS doc_id", "0L AS start", "pmod(hash(id), 64) + 1L AS length"
    )
    layouts = [
        sorted(packing.pack_pieces(pieces.repartition(n_partitions), 3, 64).collect())
        for n_partitions in (1, 5)
    ]
    assert layouts[0] == layouts[1]


def test_empty_table(spark):
    assert packing.pack_documents(
        make_documents(spark, []), read_tokenizer(queries.TOKENIZER), 1
    ).isEmpty()


def test_query_packs_every_token_with_low_padding_overhead(spark, medium_dir):
    pieces = (
        queries.packed_pieces(spark, medium_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    lengths_by_sequence = pieces.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - pieces.length == pieces.offset).all()
    assert (
        0.95 * 2048
        < lengths_by_sequence.sum().mean()
        <= lengths_by_sequence.sum().max()
        <= 2048
    )

    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))
    docs = table(medium_dir, "documents")
    tokens_by_doc = {
        doc.doc_id: [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        for doc in docs.itertuples()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces.itertuples():
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
