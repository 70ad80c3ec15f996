"""Helpers for vectorised text processing in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 10**6

Columns = Mapping[str, Any]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets one.

    A task holds several off-heap copies of each batch, and text data reaches Spark's default limit of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly equal byte size. A slice exceeds ``max_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    if len(sizes):
        total = int(sizes.sum())
        slice_ids = (np.cumsum(sizes) - sizes) * -(-total // max_bytes) // total
        yield from (
            slice(start, end) for start, end in pairwise(run_bounds(slice_ids).tolist())
        )


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches up to ``max_bytes`` and split large ones with :func:`slice_by_bytes`."""
    for batch in _coalesce_batches(batches, max_bytes):
        yield from (batch[rows] for rows in slice_by_bytes(batch["text"], max_bytes))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        if pending and pending_bytes + batch.nbytes > max_bytes:
            merged = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield merged
        pending.append(batch)
        pending_bytes += batch.nbytes
    if pending:
        yield pa.concat_batches(pending)


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
    keep_nulls: bool = False,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to ``text``. Only that column leaves the JVM.

    Null text is treated as empty, or produces null outputs if ``keep_nulls`` is set.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[rows]), schema)
            for rows in slice_by_bytes(texts, max_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    result = compute_columns(sanitized_text())
    if keep_nulls:
        result = F.when(F.col("text").isNotNull(), result)
    return docs.withColumns({name: result[name] for name in schema.names})


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of ``docs``, producing any number of rows with schema ``ddl``.

    Batches hold up to about ``max_bytes`` of text, regardless of the session's Arrow batch size.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, max_bytes):
            yield from (
                pa.RecordBatch.from_pydict(columns, schema) for columns in func(batch)
            )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return docs.withColumn("text", sanitized_text()).mapInArrow(process_partition, ddl)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), pa.array(values))
