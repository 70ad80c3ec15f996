"""DataFrames with one logical partition (``part``) per row: a set of NumPy arrays small enough for one task.

For a model with one entry per word pair, per-row overhead would dominate the shuffle. Instead, like
the blocks of a distributed matrix, partitions are stored compressed and exchange array slices.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import arrow_schema, run_bounds

Arrays = dict[str, np.ndarray]

CONTENT_FIELDS = "arrays binary, totals map<string, long>"

_MESSAGE_FIELDS = "part long, sender long, records binary"
_MIN_COMPRESSION_BYTES = 2**11
_COMPRESSION_SAMPLE_BYTES = 2**14


def serialize_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize and compress named arrays.

    Small or sorted numbers compress best when split into byte planes, while repeated hashes
    compress best unsplit. The layout is chosen by sampling the start of each array.
    """
    payload = {}
    for name, values in arrays.items():
        values = np.asarray(values)
        data = values.ravel().view(np.uint8)
        if len(data) < _MIN_COMPRESSION_BYTES:
            encoded = data.tobytes()
        else:
            num_planes = min(
                {1, values.itemsize},
                key=lambda n: sum(
                    map(len, _compress_byte_planes(data[:_COMPRESSION_SAMPLE_BYTES], n))
                ),
            )
            encoded = _compress_byte_planes(data, num_planes)
        payload[name] = values.dtype.str, values.shape, encoded
    return pickle.dumps(payload)


def _compress_byte_planes(data: np.ndarray, num_planes: int) -> list[bytes]:
    return [
        pa.compress(data[plane::num_planes].copy(), "zstd", asbytes=True)
        for plane in range(num_planes)
    ]


def deserialize_arrays(payload: bytes) -> Arrays:
    """Restore the arrays serialized by :func:`serialize_arrays`."""
    arrays = {}
    for name, (dtype, shape, planes) in pickle.loads(payload).items():
        if isinstance(planes, bytes):
            arrays[name] = np.frombuffer(planes, dtype).reshape(shape)
            continue
        arrays[name] = np.empty(shape, dtype)
        for target, plane in zip(
            arrays[name].reshape(-1).view(np.uint8).reshape(-1, len(planes)).T, planes
        ):
            target[:] = np.frombuffer(
                pa.decompress(plane, len(target), "zstd", asbytes=True), np.uint8
            )
    return arrays


def encode_partition(arrays: Arrays) -> dict[str, list]:
    """Encode one partition as :data:`CONTENT_FIELDS`, copying its scalars to ``totals`` so Spark can sum them."""
    totals = [
        (name, int(value)) for name, value in arrays.items() if np.ndim(value) == 0
    ]
    return {"arrays": [serialize_arrays(arrays)], "totals": [totals]}


def sum_totals(partitions: DataFrame, *names: str) -> list[int]:
    """Sum each named scalar across all partitions."""
    return [
        total or 0
        for total in partitions.agg(
            *(F.sum(F.col("totals")[name]) for name in names)
        ).first()
    ]


def send(
    partitions: DataFrame,
    emit_records: Callable[[int, Arrays], tuple[np.ndarray, Arrays]],
) -> DataFrame:
    """Build the outgoing messages of ``partitions``, with one row per sender and receiver pair.

    ``emit_records`` returns a partition's records as an array of receiver ids and a dict of value columns.
    """
    schema = arrow_schema(_MESSAGE_FIELDS)

    def build_messages(partition_id: int, arrays: Arrays) -> pa.RecordBatch:
        receivers, values = emit_records(partition_id, arrays)
        order = _argsort_by_receiver(receivers)
        groups = [
            order[start:end] for start, end in pairwise(run_bounds(receivers[order]))
        ]
        records = [
            serialize_arrays({name: column[group] for name, column in values.items()})
            for group in groups
        ]
        return pa.record_batch(
            [
                [receivers[group[0]] for group in groups],
                [partition_id] * len(groups),
                records,
            ],
            schema,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, payload in zip(
                batch["part"], batch["arrays"], strict=True
            ):
                yield build_messages(
                    partition_id.as_py(), deserialize_arrays(payload.as_py())
                )

    return partitions.select("part", "arrays").mapInArrow(
        process_batches, _MESSAGE_FIELDS
    )


def cogroup_partitions(
    sources: list[DataFrame],
    compute: Callable[[int, Arrays, Arrays], Mapping],
    fields: str,
) -> DataFrame:
    """Cogroup ``sources`` by partition and return the rows from ``compute(partition_id, arrays, inbox)``.

    ``sources`` are DataFrames of partitions and of messages. The inbox holds all received records ordered
    by sender, plus the sender ids in ``senders`` and the record count per sender in ``sent``.
    """
    schema = arrow_schema(fields)

    def process_group(group: pa.Table) -> pa.Table:
        arrays, received = {}, defaultdict(list)
        for row in sorted(group.to_pylist(), key=lambda row: row.get("sender") or 0):
            if row.get("arrays"):
                arrays |= deserialize_arrays(row["arrays"])
                continue
            for name, values in deserialize_arrays(row["records"]).items():
                received[name].append(values)
            received["senders"].append([row["sender"]])
            received["sent"].append([len(values)])
        inbox = defaultdict(lambda: np.empty(0, np.int64))
        inbox |= {name: np.concatenate(received.pop(name)) for name in list(received)}
        return pa.Table.from_pydict(
            compute(group["part"][0].as_py(), arrays, inbox), schema
        )

    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    # Partitions are few and large, so assign them to tasks round-robin; hashing would cause skew.
    num_tasks = int(unioned.sparkSession.conf.get("spark.sql.shuffle.partitions")) | 1
    repartitioned = (
        unioned.drop("totals")
        .withColumn("task", F.pmod("part", num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
    )
    return repartitioned.groupBy("task", "part").applyInArrow(process_group, fields)


def update(
    sources: list[DataFrame], compute: Callable[[int, Arrays, Arrays], Arrays]
) -> DataFrame:
    """Replace each partition's arrays with the result of ``compute``; see :func:`cogroup_partitions`."""
    return cogroup_partitions(
        sources,
        lambda partition_id, arrays, inbox: {
            "part": [partition_id],
            **encode_partition(compute(partition_id, arrays, inbox)),
        },
        f"part long, {CONTENT_FIELDS}",
    )


def reply_indices(receivers: np.ndarray) -> np.ndarray:
    """Return the inbox index of the reply to each record that a partition sent to ``receivers``."""
    indices = np.empty(len(receivers), np.int32)
    indices[_argsort_by_receiver(receivers)] = np.arange(len(receivers))
    return indices


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    return np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
