"""Score texts with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it, and each word type is a dish. Each table is a customer of a shared parent
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word. An
end-of-text token terminates each text and also serves as the context of the first word.

The model is never pruned, collected or broadcast. The corpus is stored in *blocks* of encoded texts,
and the model is hash-partitioned into *word partitions* and *bigram partitions*. Each block emits
every distinct word and bigram once, so frequent words do not become hot keys, and even a single
word's restaurant is spread across all bigram partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, map_texts, slice_by_bytes
from tallyhouse.llm.parts import (
    CONTENT_FIELDS,
    Arrays,
    sum_totals,
    encode_partition,
    cogroup_partitions,
    reply_indices,
    send,
    update,
)
from tallyhouse.llm.seating import sample_table_counts
from tallyhouse.llm.steps import CorpusScratch
from tallyhouse.llm.words import extend_hashes, split
from tallyhouse.session import checkpoint

_END_TOKEN = np.uint64(1)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYorConfig:
    """Priors for the context and parent restaurants, and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 100.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError("strengths and the number of samples must be positive")


def score_texts(
    docs: DataFrame,
    held_out: Column,
    config: PitmanYorConfig = PitmanYorConfig(),
    smoothing: float = 0.1,
    block_bytes: int = 10 * 2**20,
    tokens_per_part: int = 2_000_000,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Texts are split on whitespace, A-Z is lower-cased, and an end token is appended; a null or empty
    text has only the end token. All rows are used, including duplicates and rows with a null ``doc_id``.
    ``score`` is the log10 probability of the text, with each token's predictive probability
    averaged over the samples, and ``perplexity`` is derived from it. ``base_score`` is the score of a
    unigram baseline with additive ``smoothing``. ``n_known`` counts how many of a text's ``n_tokens``
    occur among the ``train_tokens``. With no training rows, every token is out of vocabulary and
    both scores are 0. The result does not depend on how the input is partitioned.
    """
    corpus = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    with CorpusScratch(docs.sparkSession) as scratch:
        encoded = map_texts(corpus, _encode_block, CONTENT_FIELDS, block_bytes)
        blocks = scratch.store(
            "blocks", encoded.withColumn("part", F.monotonically_increasing_id())
        )
        total_tokens, train_tokens = sum_totals(blocks, "all_tokens", "train_tokens")
        steps = _Steps(config, pair_parts=total_tokens // tokens_per_part + 1)

        words = scratch.store("words", steps.count_words(blocks))
        blocks = scratch.store("blocks", steps.number_words(blocks, words))
        bigrams = scratch.store("pairs", steps.count_pairs(blocks))
        (vocab_size,) = sum_totals(words, "known")
        dishes, restaurants, parent_samples = _run_gibbs_chain(
            steps, scratch, words, bigrams, vocab_size
        )

        words = scratch.store(
            "words", update([words, restaurants], lambda _, arrays, inbox: arrays)
        )
        bigrams = scratch.store(
            "pairs", update([bigrams, dishes], steps.mean_discounted_counts)
        )
        replies = [
            steps.word_predictions(words, parent_samples, vocab_size),
            steps.pair_predictions(bigrams),
        ]
        base_total = train_tokens + smoothing * (vocab_size + 1)
        scores = cogroup_partitions(
            [blocks, *replies],
            partial(steps.score, smoothing, base_total),
            _SCORES_SCHEMA,
        )
        return checkpoint(scores).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )


def _run_gibbs_chain(
    steps: "_Steps",
    scratch: CorpusScratch,
    words: DataFrame,
    bigrams: DataFrame,
    vocab_size: int,
) -> tuple[DataFrame, DataFrame, list[list[int]]]:
    """Alternately resample the context and parent restaurants, starting from one table per dish.

    Returns the sampled bigram and word partitions, and the parent's customer and table totals per sample.
    """
    dishes = scratch.store("dishes", update([bigrams], steps.first_seating))
    restaurants = words
    parent_samples = [[vocab_size, vocab_size]]
    for sweep in range(steps.model.burn_in + steps.model.samples + 1):
        if sweep:
            weights = steps.table_weights(
                restaurants, parent_samples[-1], vocab_size, sweep
            )
            dishes = scratch.store(
                "dishes", steps.seat_contexts(dishes, weights, sweep)
            )
        resampled = steps.seat_parent(
            restaurants, dishes, parent_samples[-1], vocab_size, sweep
        )
        restaurants = scratch.store("restaurants", resampled)
        parent_samples.append(
            sum_totals(restaurants, "parent_customers", "parent_tables")
        )
    return dishes, restaurants, parent_samples[-steps.model.samples :]


def _encode_block(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Dictionary-encode a batch as distinct ``words``, their training ``counts``, and ``tokens`` that index them."""
    hashes, lengths = [], []
    for rows in slice_by_bytes(batch["text"]):
        tokenised = split(batch["text"][rows])
        hashes.append(np.insert(tokenised.hashes(), tokenised.bounds[1:], _END_TOKEN))
        lengths.append(tokenised.counts() + 1)
    tokens, words = pd.factorize(np.concatenate(hashes))
    # Assign small IDs to frequent words for better compression.
    by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
    block = {
        "doc_id": batch["doc_id"].fill_null(0).to_numpy(),
        "no_id": batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        "held_out": batch["held_out"].to_numpy(zero_copy_only=False),
        "lengths": np.concatenate(lengths),
        "words": words[by_frequency].view(np.int64),
        "tokens": np.argsort(by_frequency).astype(np.int32)[tokens],
    }
    counts = np.bincount(block["tokens"][_training_mask(block)], minlength=len(words))
    yield encode_partition(
        block
        | {"counts": counts, "all_tokens": len(tokens), "train_tokens": counts.sum()}
    )


def _training_mask(block: Arrays) -> np.ndarray:
    return np.repeat(~block["held_out"], block["lengths"])


def _extract_bigrams(block: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and word of each distinct bigram in the block, and each token's bigram index."""
    size = np.int64(len(block["words"]))
    distinct, bigram_ids = np.unique(
        np.roll(block["tokens"], 1) * size + block["tokens"], return_inverse=True
    )
    return (
        (distinct // size).astype(np.int32),
        (distinct % size).astype(np.int32),
        bigram_ids.astype(np.int32),
    )


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return extend_hashes(contexts.view(np.uint64), words.view(np.uint64)).view(np.int64)


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, values, size).astype(np.int64)


def _build_reply_routing(inbox: Arrays, key_indices: np.ndarray) -> Arrays:
    """Build the routing metadata a partition needs to reply to each incoming record later."""
    return {
        "senders": inbox["senders"],
        "sent": inbox["sent"],
        "asked": key_indices.astype(np.int32),
    }


def _build_reply(
    state: Arrays, values: Arrays, prefix: str = ""
) -> tuple[np.ndarray, Arrays]:
    key_indices = state[f"{prefix}asked"]
    receivers = np.repeat(state[f"{prefix}senders"], state[f"{prefix}sent"])
    return receivers, {name: column[key_indices] for name, column in values.items()}


@dataclass(frozen=True)
class _Steps:
    """Shuffle stages that exchange data between blocks, word partitions and bigram partitions."""

    model: PitmanYorConfig
    pair_parts: int

    @property
    def word_parts(self) -> int:
        return self.pair_parts // 3 + 1

    def word_part(self, words: np.ndarray) -> np.ndarray:
        return words % self.word_parts

    def pair_part(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return _hash_bigrams(contexts, words) % self.pair_parts

    def random(self, *seed_keys: int) -> np.random.Generator:
        """Create an RNG seeded by step, sweep and partition, so that task retries are deterministic."""
        return np.random.default_rng([self.model.seed, *seed_keys])

    def count_words(self, blocks: DataFrame) -> DataFrame:
        """Count words and assign compact IDs in descending frequency order within each partition.

        A word's ID maps to the same partition as its hash.
        """

        def emit(_: int, block: Arrays) -> tuple[np.ndarray, Arrays]:
            return self.word_part(block["words"]), {
                "words": block["words"],
                "counts": block["counts"],
            }

        def aggregate(part_id: int, _: Arrays, inbox: Arrays) -> Arrays:
            hashes, key_indices = np.unique(inbox["words"], return_inverse=True)
            counts = _sum_by_index(key_indices, inbox["counts"], len(hashes))
            by_frequency = np.argsort(-counts, kind="stable")
            return {
                "words": np.arange(len(hashes)) * self.word_parts + part_id,
                "counts": counts[by_frequency],
                "known": np.count_nonzero(counts),
                **_build_reply_routing(inbox, np.argsort(by_frequency)[key_indices]),
            }

        return update([send(blocks, emit)], aggregate)

    def number_words(self, blocks: DataFrame, words: DataFrame) -> DataFrame:
        def assign_ids(_: int, block: Arrays, inbox: Arrays) -> Arrays:
            return block | {
                "words": inbox["words"][reply_indices(self.word_part(block["words"]))]
            }

        return update(
            [
                blocks,
                send(
                    words,
                    lambda _, state: _build_reply(state, {"words": state["words"]}),
                ),
            ],
            assign_ids,
        )

    def count_pairs(self, blocks: DataFrame) -> DataFrame:
        """Count bigrams, keeping word IDs only for ``repeated`` ones, since a singleton always has one table."""

        def emit(_: int, block: Arrays) -> tuple[np.ndarray, Arrays]:
            contexts, words, bigram_ids = _extract_bigrams(block)
            counts = np.bincount(
                bigram_ids[_training_mask(block)], minlength=len(words)
            ).astype(np.int32)
            contexts = block["words"][contexts]
            words = block["words"][words]
            return self.pair_part(contexts, words), {
                "contexts": contexts,
                "words": words,
                "counts": counts,
            }

        def aggregate(_: int, _state: Arrays, inbox: Arrays) -> Arrays:
            key_indices, hashes = pd.factorize(
                _hash_bigrams(inbox["contexts"], inbox["words"])
            )
            counts = _sum_by_index(key_indices, inbox["counts"], len(hashes))
            row_indices = np.empty(len(hashes), np.int64)
            row_indices[key_indices] = np.arange(len(key_indices))
            repeated = np.flatnonzero(counts > 1)
            repeated = repeated[np.argsort(hashes[repeated])]
            bigrams = np.stack(
                [
                    inbox["contexts"][row_indices[repeated]],
                    inbox["words"][row_indices[repeated]],
                ]
            )
            words, word_indices = np.unique(bigrams.ravel(), return_inverse=True)
            dishes = {
                "repeated": repeated,
                "words": words,
                "members": word_indices.reshape(2, -1),
            }
            return {
                "counts": counts,
                **dishes,
                **_build_reply_routing(inbox, key_indices),
            }

        return update([send(blocks, emit)], aggregate)

    def first_seating(self, _: int, bigrams: Arrays, _inbox: Arrays) -> Arrays:
        customers = bigrams["counts"][bigrams["repeated"]]
        seating = {
            "customers": customers,
            "tables": np.ones_like(customers),
            "table_sum": np.zeros_like(customers),
        }
        return {"words": bigrams["words"], "members": bigrams["members"], **seating}

    def seat_parent(
        self,
        restaurants: DataFrame,
        dishes: DataFrame,
        parent_totals: list[int],
        vocab_size: int,
        sweep: int,
    ) -> DataFrame:
        """Aggregate table counts by context and by dish, then resample the parent with the latter as customers.

        A word occurs equally often as a context and as a dish. Its table count in either role is
        therefore its frequency minus the number of customers who joined an existing table.
        """
        discount = self.model.parent_discount
        strength = self.model.parent_strength
        weight = (
            discount
            * self.random(0, sweep).gamma(strength / discount + parent_totals[1])
            / (vocab_size + 1)
        )

        def emit(_: int, state: Arrays) -> tuple[np.ndarray, Arrays]:
            extra_customers = state["customers"] - state["tables"]
            size = len(state["words"])
            as_context, as_dish = (
                _sum_by_index(indices, extra_customers, size)
                for indices in state["members"]
            )
            return self.word_part(state["words"]), {
                "words": state["words"],
                "as_context": as_context,
                "as_dish": as_dish,
            }

        def resample(part_id: int, state: Arrays, inbox: Arrays) -> Arrays:
            words, counts = state["words"], state["counts"]
            key_indices = np.searchsorted(words, inbox["words"])
            customers = counts - _sum_by_index(
                key_indices, inbox["as_dish"], len(words)
            )
            tables = sample_table_counts(
                customers,
                np.full(len(words), weight),
                discount,
                self.random(1, sweep, part_id),
            )
            sample = [
                counts - _sum_by_index(key_indices, inbox["as_context"], len(words)),
                customers,
                tables,
            ]
            return {
                "words": words,
                "counts": counts,
                "samples": np.stack(
                    [*state.get("samples", []), sample][-self.model.samples :]
                ),
                "parent_customers": customers.sum(),
                "parent_tables": tables.sum(),
                **{
                    f"dish_{name}": values
                    for name, values in _build_reply_routing(inbox, key_indices).items()
                },
            }

        return update([restaurants, send(dishes, emit)], resample)

    def parent_mass(
        self, sample: np.ndarray, parent_totals: list[int], vocab_size: int
    ) -> np.ndarray:
        """Return each word's predictive probability in the parent, scaled by its strength plus total customers."""
        _, customers, tables = sample
        backoff_mass = (
            self.model.parent_strength + self.model.parent_discount * parent_totals[1]
        )
        return (
            customers
            - self.model.parent_discount * tables
            + backoff_mass / (vocab_size + 1)
        )

    def table_weights(
        self,
        restaurants: DataFrame,
        parent_totals: list[int],
        vocab_size: int,
        sweep: int,
    ) -> DataFrame:
        """Sample each restaurant's new-table (backoff) weight and each word's probability in the parent.

        Dishes are conditionally independent given these auxiliary variables, so they can be resampled in parallel.
        """

        def emit(part_id: int, state: Arrays) -> tuple[np.ndarray, Arrays]:
            rng = self.random(2, sweep, part_id)
            sample = state["samples"][-1]
            config = self.model
            backoff = config.discount * rng.gamma(
                config.strength / config.discount + sample[0]
            )
            probs = rng.gamma(self.parent_mass(sample, parent_totals, vocab_size)) / (
                config.parent_strength + parent_totals[0]
            )
            return _build_reply(
                state,
                {
                    "opening": backoff.astype(np.float32),
                    "served": probs.astype(np.float32),
                },
                "dish_",
            )

        return send(restaurants, emit)

    def seat_contexts(
        self, dishes: DataFrame, weights: DataFrame, sweep: int
    ) -> DataFrame:
        def resample(part_id: int, state: Arrays, inbox: Arrays) -> Arrays:
            contexts, words = reply_indices(self.word_part(state["words"]))[
                state["members"]
            ]
            weight = inbox["opening"][contexts] * inbox["served"][words]
            tables = sample_table_counts(
                state["customers"],
                weight,
                self.model.discount,
                self.random(3, sweep, part_id),
            )
            return state | {
                "tables": tables,
                "table_sum": state["table_sum"] + tables * (sweep > self.model.burn_in),
            }

        return update([dishes, weights], resample)

    def mean_discounted_counts(self, _: int, state: Arrays, _inbox: Arrays) -> Arrays:
        tables = np.minimum(state["counts"], 1.0)
        tables[state["repeated"]] = state["table_sum"] / self.model.samples
        discounted = (state["counts"] - self.model.discount * tables).astype(np.float32)
        return {"discounted": discounted, **_build_reply_routing(state, state["asked"])}

    def pair_predictions(self, bigrams: DataFrame) -> DataFrame:
        return send(
            bigrams,
            lambda _, state: _build_reply(state, {"discounted": state["discounted"]}),
        )

    def word_predictions(
        self, words: DataFrame, parent_samples: list[list[int]], vocab_size: int
    ) -> DataFrame:
        """Send each word's count, and its backoff weight and parent probability per sample, to the blocks."""

        def emit(_: int, state: Arrays) -> tuple[np.ndarray, Arrays]:
            values = {"counts": state["counts"]}
            for i, (sample, totals) in enumerate(
                zip(state["samples"], parent_samples, strict=True)
            ):
                probs = self.parent_mass(sample, totals, vocab_size) / (
                    self.model.parent_strength + totals[0]
                )
                values[f"opening_{i}"] = (
                    self.model.strength + self.model.discount * sample[0]
                ).astype(np.float32)
                values[f"served_{i}"] = probs.astype(np.float32)
            return _build_reply(state, values)

        return send(words, emit)

    def score(
        self, smoothing: float, base_total: float, _: int, block: Arrays, inbox: Arrays
    ) -> Columns:
        contexts, words, bigram_ids = _extract_bigrams(block)
        bigram_indices = reply_indices(
            self.pair_part(block["words"][contexts], block["words"][words])
        )
        word_indices = reply_indices(self.word_part(block["words"]))
        contexts = word_indices[contexts]
        words = word_indices[words]
        counts = inbox["counts"][word_indices]
        mass = inbox["discounted"][bigram_indices].astype(np.float64)
        for i in range(self.model.samples):
            mass += (
                inbox[f"opening_{i}"][contexts]
                * inbox[f"served_{i}"][words]
                / self.model.samples
            )
        log_probs = np.log10(
            np.minimum(mass / (self.model.strength + inbox["counts"][contexts]), 1)
        )
        starts = np.cumsum(block["lengths"]) - block["lengths"]
        return {
            "doc_id": pa.array(block["doc_id"], mask=block["no_id"]),
            "held_out": block["held_out"],
            "n_tokens": block["lengths"],
            "n_known": np.add.reduceat(
                (counts > 0)[block["tokens"]], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10((counts + smoothing) / base_total)[block["tokens"]], starts
            ),
            "score": np.add.reduceat(log_probs[bigram_ids], starts),
        }
