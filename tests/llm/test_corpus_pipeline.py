"""Per-stage and end-to-end tests for the corpus pipeline."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tallyhouse.session import get_shared_folder
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import write_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_on(spark, small_dir, tmp_path):
    """Return a function that runs the pipeline on document rows and returns each stage's stored output."""

    def run_pipeline(rows):
        write_parquet(
            tmp_path / "documents.parquet",
            rows,
            StructType.fromDDL(f"{DOCUMENTS_SCHEMA}, score string"),
        )
        table(small_dir, "benchmark").to_parquet(tmp_path / "benchmark.parquet")
        shared_dir = Path(get_shared_folder(spark))
        existing_dirs = set(shared_dir.glob("corpus-*"))
        result_df = corpus_pipeline.run(spark, str(tmp_path))
        (output_dir,) = set(shared_dir.glob("corpus-*")) - existing_dirs
        outputs = [
            pd.read_parquet(output_dir / name, dtype_backend="pyarrow")
            for name, _ in corpus_pipeline.STAGES
        ]
        assert result_df.count() == len(outputs[-1])
        return outputs

    return run_pipeline


def test_each_stage_filters_or_transforms_injected_documents(run_on, small_dir):
    sample = table(small_dir, "documents")
    benchmark_texts = table(small_dir, "benchmark").text
    words = [
        word
        for text in sample.text[sample.lang == "en"]
        for word in text.split()
        if word.isalpha()
    ]
    clean_text, contaminated_text, pii_text = (
        " ".join(words[start::97][:150]) for start in range(3)
    )
    injected_docs = {
        1000: clean_text,
        1001: "東京 大阪 京都",
        1002: f"{clean_text} again",
        1003: f"{contaminated_text} {benchmark_texts[0]}",
        # The email address is fictitious.
        1004: f"{pii_text} jo [at] example.com",
    }
    rows = [
        *sample.to_dict("records"),
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()),
    ]
    outputs = run_on(rows)
    assert [sorted(set(output.doc_id) & set(injected_docs)) for output in outputs] == [
        [1000, 1002, 1003, 1004],
        [1000, 1003, 1004],
        *[[1000, 1004]] * 3,
    ]
    assert len(outputs[0]) == len(rows) - 1 and set(outputs[4].doc_id) == set(
        outputs[2].doc_id
    )
    assert all(
        list(output.columns) == [*sample.columns, "score"] for output in outputs[:4]
    )
    masked = outputs[3].set_index("doc_id")
    assert (masked.text[1000], masked.text[1004]) == (clean_text, f"{pii_text} <EMAIL>")
    assert list(masked.n_chars) == list(map(len, masked.text))


def test_handles_edge_case_rows(run_on):
    outputs = run_on(
        [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS]
    )
    assert [len(output) for output in outputs[:4]] == [8, 6, 6, 6]
    assert (outputs[4].start == 0).sum() == 6


def test_handles_empty_input(run_on):
    assert [len(output) for output in run_on([])] == [0] * 5
