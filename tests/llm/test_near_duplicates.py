"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse import crosscheck
from tallyhouse.llm import queries
from tallyhouse.llm.linking import link_within_groups
from tallyhouse.llm.minhash import build_shingle_sets, super_minhash
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tallyhouse.llm.union_find import union_find
from tallyhouse.llm.words import HASH_MULTIPLIER, mix64
from tallyhouse.sources.scratch import ScratchStorage
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    random_text,
    tokenize,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    run_sql,
)


def brute_force_clusters(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_early_stopping_matches_full_permutation_signature():
    shingles = build_shingle_sets(
        pa.array([random_text(size, size) for size in (1, 3, 40, 400)]), 1
    )
    n_slots = 16
    for signature, hashes in zip(
        super_minhash(shingles, n_slots),
        np.split(shingles.hashes, shingles.bounds[1:-1]),
        strict=True,
    ):
        expected = [2**64] * n_slots
        for shingle_hash in hashes:
            permutation = list(range(n_slots))
            for rank, random_bits in enumerate(
                mix64(
                    shingle_hash
                    + np.arange(1, n_slots + 1, dtype=np.uint64) * HASH_MULTIPLIER
                ).tolist()
            ):
                swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], (rank << 40) + random_bits % 2**40
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_plain_minhash():
    words = random_text(1, 50).split()
    shingles = build_shingle_sets(
        pa.array([" ".join(words[:45]), " ".join(words[5:])]), 1
    )
    estimates = [
        np.equal(*super_minhash(shingles, 240, seed)).mean() for seed in range(400)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.004)
    assert np.var(estimates) < 0.7 * 0.8 * 0.2 / 240


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(5), SimilarityConfig(2, block_rows=16, block_bytes=8000)],
    ids=["whole groups", "in blocks"],
)
def test_clusters_match_brute_force(spark, similarity):
    rng = random.Random(2)
    chain_words = random_text(3, 200).split()
    texts = [
        apply_random_edits(random_text(seed, 60), rng.randrange(6), rng)
        for seed in (4, 5)
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 5)]
    texts += ["a b c d e", "a b c d e f", "a b c d x"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = group_near_duplicates(make_documents(spark, rows), similarity)
    assert_same_rows(
        collect_rows(actual), brute_force_clusters(rows, similarity.shingle_words)
    )


def test_large_near_duplicate_group_uses_linear_comparisons_in_bounded_tiles(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(contents):
        assert len(contents) < 200
        values = contents.to_numpy()

        def is_similar(index, candidates):
            comparisons.add(len(candidates))
            return values[candidates] == values[index]

        return is_similar

    members = spark.range(3000).selectExpr("1L AS group", "id AS member", "1 AS weight")
    contents = spark.range(3000).selectExpr(
        "id AS member", "IF(id < 2, 1, 0) AS content"
    )
    with ScratchStorage(spark) as scratch:
        roots = union_find(
            link_within_groups(members, contents, make_comparator, 100, scratch),
            scratch,
            "roots",
        )
        assert dict(collect_rows(roots.groupBy("root").count())) == {0: 1, 2: 2997}
    assert comparisons.value < 5 * 3000


def test_union_find_resolves_long_chain(spark):
    nodes = random.Random(6).sample(range(300), 300)
    with ScratchStorage(spark) as scratch:
        roots = union_find(
            make_df(spark, "source long, target long", zip(nodes, nodes[1:])),
            scratch,
            "roots",
        )
        assert dict(collect_rows(roots)) == dict.fromkeys(range(1, 300), 0)


def test_edge_case_rows(spark):
    assert_same_rows(
        collect_rows(group_near_duplicates(make_edge_case_documents(spark))),
        [
            *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
            *[(doc_id, 1, doc_id, True) for doc_id in (4, 6, 6, None, 8, 9)],
            (5, 1, 4, False),
            (-7, 5, -7, True),
            (2**62, 59_996, 2**62, True),
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_column(deduplicated, "doc_id"), key=str) == [
        -7,
        1,
        2,
        3,
        4,
        2**62,
        6,
        8,
        9,
        None,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    columns, expected = run_sql(
        small_dir, crosscheck.statement("near_duplicate_groups")
    )
    actual = queries.near_duplicate_groups(spark, small_dir)
    assert actual.columns == columns
    assert_same_rows(collect_rows(actual), expected)
