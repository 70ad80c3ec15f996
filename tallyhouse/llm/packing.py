"""Pack tokenised documents into training sequences using online sum-of-squares bin packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, binary_column, map_texts, concat_ranges
from tallyhouse.llm.steps import unique_column_name
from tallyhouse.llm.tokenizing import Encoder

CONTEXT_LENGTH = 2048
DOCUMENTS_PER_BUCKET = 20_000

_SEQUENCES_PER_BUCKET = 2**32
_TOKENIZE_SLICE_BYTES = 2 * 2**20


class SumOfSquaresPacker:
    """Online sum-of-squares bin packer (Csirik et al., 2006).

    ``counts[level]`` is the number of open windows that hold ``level`` tokens. Each piece is placed at
    the fill level that minimises the sum of squared counts, with ties going to the highest level. This
    keeps gaps of every size available, so most pieces fill a window exactly.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece of ``length`` tokens; 0 means a new window."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self.window}"
            )
        source_counts = self.counts[:-length]
        target_counts = self.counts[length:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are not counted.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window id and the piece's offset in it."""
        level = self.best_level(length)
        if level:
            window_id = self._open[level].pop()
            self.counts[level] -= 1
        else:
            window_id, self._opened = self._opened, self._opened + 1
        if level + length < self.window:
            self._open[level + length].append(window_id)
            self.counts[level + length] += 1
        return window_id, level


def split_into_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the ids into full windows plus a final piece.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). A null or empty text yields only ``end_id``.
    Every row is treated as a separate document, even if its ``doc_id`` is null or duplicated.
    """
    # Python workers cache broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_json}
    )

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["tokenizer"]
            )
        ids, bounds = broadcast_state.value["encoder"].encode(batch["text"])
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        ids = np.insert(ids, bounds[1:], end_id)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.minimum(token_counts[doc_indices] - starts, window),
            "doc_tokens": token_counts[doc_indices],
            "ids": binary_column(
                ids, np.append(bounds[doc_indices] + doc_indices + starts, len(ids))
            ),
        }

    fields = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"),
        split_batch,
        fields,
        _TOKENIZE_SLICE_BYTES,
    )


def choose_bucket_count(docs: DataFrame) -> int:
    """Return a bucket count high enough to keep tasks short and low enough that partly filled windows are negligible."""
    return max(1, -(-docs.count() // DOCUMENTS_PER_BUCKET))


def pack_pieces(
    pieces: DataFrame, num_buckets: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each piece from :func:`split_into_pieces` a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Pieces are hash-partitioned into ``num_buckets`` independently packed buckets, which avoids skew from
    long documents, hot sources and duplicate texts. Each bucket is sorted longest first, so short pieces
    fill the gaps and the layout is independent of input partitioning and task retries. Only lengths
    stream through a packer, which never moves a placed piece and keeps only open windows in memory.
    """
    pieces = pieces.drop("sequence_id", "offset")
    bucket_col = unique_column_name(pieces, "lane")

    @F.arrow_udf("sequence_id long, offset long")
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_bucket, packer = None, None
        for bucket_ids, lengths in batches:
            placements = np.empty((2, len(lengths)), np.int64)
            for row, (bucket_id, length) in enumerate(
                zip(bucket_ids.to_pylist(), lengths.to_pylist(), strict=True)
            ):
                if bucket_id != current_bucket:
                    current_bucket = bucket_id
                    packer = SumOfSquaresPacker(window)
                placements[:, row] = packer.place(length)
            placements[0] += bucket_ids.to_numpy() * _SEQUENCES_PER_BUCKET
            yield pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    # Placement depends on earlier rows. Mark the UDF nondeterministic so the optimizer cannot reorder or filter them.
    placement = pack.asNondeterministic()(bucket_col, "length")
    return (
        pieces.withColumn(
            bucket_col, F.pmod(F.xxhash64("doc_id", "start", "length"), num_buckets)
        )
        .repartitionById(num_buckets, F.col(bucket_col).cast("int"))
        .sortWithinPartitions(
            bucket_col, F.desc("length"), "doc_id", "start", F.xxhash64(*pieces.columns)
        )
        .withColumn(bucket_col, placement)
        .select("*", f"{bucket_col}.*")
        .drop(bucket_col)
    )


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenise, split and pack ``docs``, returning one row per piece with its ``ids`` and placement."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_json, end_id, window),
        choose_bucket_count(docs),
        window,
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to the window, the unpadded ``n_tokens`` and its ``pieces``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids",
            F.rpad(concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))),
        )
        .withColumn(
            "pieces", F.transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )
