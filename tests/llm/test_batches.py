"""Tests that rebatching texts preserves every row, regardless of the input batch size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import map_texts, rebatch
from tests.llm.support import make_documents
from tests.support import collect_column, setting


@given(
    batches=st.lists(st.lists(st.text(max_size=20), max_size=6), max_size=6),
    max_bytes=st.integers(1, 200),
)
@settings(deadline=None, database=None)
def test_rebatch_preserves_order_and_only_last_text_can_exceed_max_bytes(
    batches, max_bytes
):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    output_batches = [
        batch["text"].to_pylist() for batch in rebatch(input_batches, max_bytes)
    ]
    assert sum(output_batches, []) == sum(batches, [])
    assert all(
        texts and len("".join(texts[:-1]).encode()) <= max_bytes
        for texts in output_batches
    )


def test_map_texts_merges_small_arrow_batches(spark):
    docs_df = make_documents(spark, enumerate(["x" * 1000] * 25)).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        batch_sizes_df = map_texts(
            docs_df,
            lambda batch: [{"texts": [len(batch)]}],
            "texts long",
            max_bytes=11_000,
        )
        assert sorted(collect_column(batch_sizes_df, "texts")) == [5, 10, 10]
