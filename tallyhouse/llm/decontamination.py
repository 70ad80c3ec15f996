"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, map_texts
from tallyhouse.llm.question_templates import Canonicaliser, TokenType
from tallyhouse.llm.steps import unique_column_name
from tallyhouse.session import broadcast_if_small

_ITEM_WINDOWS_SCHEMA = (
    "window long, width int, item_id long, item_words long, item_place long, first_word long, last_word long, "
    "literal boolean, item_slots array<long>"
)
_DOCUMENT_WINDOWS_SCHEMA = "window long, doc_id long, text_hash long, place long, literal boolean, slots array<long>"
_MAX_FILTER_CELLS = 2**21
_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a leaked benchmark item.

    An item has leaked if matching windows cover at least ``min_words`` or a ``min_coverage`` fraction
    of its words. A window spans ``window`` tokens, or the entire item if it is shorter, and must contain
    at least ``min_plain_words`` non-placeholder words. Items with fewer are skipped as too generic.
    """

    window: int = 8
    min_plain_words: int = 4
    min_words: int = 13
    min_coverage: float = 0.6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash`` (to distinguish rows with duplicate or null IDs),
    ``item_id``, ``matched_words``, ``coverage`` and ``verbatim`` (all matched words match literally).
    Items with identical text are deduplicated to the smallest ID. Null and empty texts never match.

    Document and item windows are joined on their hash, after a size-bounded Bloom filter has dropped
    nearly all non-matching windows during the scan. Matches at the same relative offset form an
    alignment, which is valid only if the item's name and unit slots map one-to-one to the document's.
    Numbers are unconstrained, since two numbers are often equal by coincidence.
    """
    canonicaliser = Canonicaliser()
    items = benchmark.groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    item_windows = broadcast_if_small(
        map_texts(
            items,
            partial(_extract_item_windows, canonicaliser, rule),
            _ITEM_WINDOWS_SCHEMA,
        )
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    candidates = map_texts(
        keyed_docs,
        partial(
            _extract_candidate_windows, canonicaliser, _WindowBloomFilter(item_windows)
        ),
        _DOCUMENT_WINDOWS_SCHEMA,
    )

    group_keys = ["doc_id", "text_hash", "item_id", "item_words"]
    alignments = (
        candidates.join(item_windows, ["window", "literal"])
        .groupBy(*group_keys, "literal", F.col("place") - F.col("item_place"))
        .agg(
            _collect_array_union(F.sequence("first_word", "last_word")).alias("words"),
            _collect_array_union(F.arrays_zip("item_slots", "slots")).alias("bindings"),
        )
    )
    distinct_slot_counts = [
        F.size(F.array_distinct(f"bindings.{side}")) for side in ("item_slots", "slots")
    ]
    return (
        alignments.filter(F.least(*distinct_slot_counts) == F.size("bindings"))
        .select(*group_keys, "literal", F.explode("words").alias("word"))
        .groupBy(*group_keys)
        .agg(
            F.size(F.collect_set("word")).cast("long").alias("matched_words"),
            F.size(F.collect_set(F.when(F.col("literal"), F.col("word")))).alias(
                "literal_words"
            ),
        )
        .selectExpr(
            "* EXCEPT (item_words, literal_words)",
            "matched_words / item_words AS coverage",
            "literal_words = matched_words AS verbatim",
        )
        .filter(
            (F.col("matched_words") >= rule.min_words)
            | (F.col("coverage") >= rule.min_coverage)
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``coverage`` of the highest-coverage item.

    Ties are broken by the smallest item ID. Each row is evaluated on its own text; see :func:`find_leaks`.
    """
    key_col = unique_column_name(docs, "key")
    leak_col = unique_column_name(docs, "found")
    best_id = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id"))
    summary = F.struct(
        F.count("*").alias("n_items"),
        best_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    leaks = find_leaks(docs, benchmark, rule).groupBy(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    columns = {
        "contaminated": F.col(leak_col).isNotNull(),
        "n_items": F.coalesce(f"{leak_col}.n_items", F.lit(0)),
        "item_id": F.col(f"{leak_col}.item_id"),
        "coverage": F.coalesce(f"{leak_col}.coverage", F.lit(0.0)),
    }
    flagged = docs.join(
        broadcast_if_small(leaks.agg(summary.alias(leak_col))),
        _row_key() == F.col(key_col),
        "left",
    )
    return flagged.withColumns(columns).drop(key_col, leak_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` detects a benchmark item."""
    key_col = unique_column_name(docs, "key")
    leak_keys = (
        find_leaks(docs, benchmark, rule)
        .select(F.struct("doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(leak_keys), _row_key() == F.col(key_col), "left_anti"
    )


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


class _WindowBloomFilter:
    """A blocked Bloom filter over the benchmark's window hashes, along with the set of window widths.

    Each window sets four bits in one cell. A very large benchmark saturates the filter, which lets
    more windows reach the join but does not change the result.
    """

    def __init__(self, windows: DataFrame) -> None:
        count, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
        self.widths = set(widths)
        self._cells = np.zeros(
            min(2 ** (2 * count).bit_length(), _MAX_FILTER_CELLS), np.uint64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        cell = F.pmod("window", len(self._cells)).alias("cell")
        cell_masks = (
            windows.groupBy(cell)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        self._cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the window ``hashes`` that may occur in the benchmark."""
        cells = self._cells[hashes.view(np.int64) & len(self._cells) - 1]
        indices = np.flatnonzero(cells)
        for shift in _FILTER_SHIFTS:
            indices = indices[
                (cells[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
            ]
        return indices


def _extract_item_windows(
    canonicaliser: Canonicaliser, rule: LeakRule, batch: pa.RecordBatch
) -> Iterator[Columns]:
    literal, template = canonicaliser.views(batch["text"])
    word_counts = np.bincount(literal.owners, minlength=len(batch))
    for view in (literal, template):
        widths = np.minimum(np.bincount(view.owners, minlength=len(batch)), rule.window)
        for width, hashes, in_bounds in view.windows(set(widths.tolist())):
            plain_word_counts = np.convolve(
                view.kinds == TokenType.WORD, np.ones(width, int), "valid"
            )
            matches_width = widths[view.owners[: len(hashes)]] == width
            starts = np.flatnonzero(
                in_bounds & matches_width & (plain_word_counts >= rule.min_plain_words)
            )
            yield {
                "window": hashes[starts].view(np.int64),
                "width": np.full(len(starts), width),
                "item_id": batch["item_id"].take(view.owners[starts]),
                "item_words": word_counts[view.owners[starts]],
                "item_place": view.places(starts),
                "first_word": view.firsts[starts],
                "last_word": view.lasts[starts + width - 1],
                "literal": np.full(len(starts), view is literal),
                "item_slots": view.slots(starts, width),
            }


def _extract_candidate_windows(
    canonicaliser: Canonicaliser, known: _WindowBloomFilter, batch: pa.RecordBatch
) -> Iterator[Columns]:
    literal, template = canonicaliser.views(batch["text"])
    for view in (literal, template):
        for width, hashes, in_bounds in view.windows(known.widths):
            starts = known.passing(hashes)
            starts = starts[in_bounds[starts]]
            yield {
                "window": hashes[starts].view(np.int64),
                "doc_id": batch["doc_id"].take(view.owners[starts]),
                "text_hash": batch["text_hash"].take(view.owners[starts]),
                "place": view.places(starts),
                "literal": np.full(len(starts), view is literal),
                "slots": view.slots(starts, width),
            }
