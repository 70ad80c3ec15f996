"""Train a text quality classifier on labelled documents and score a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.additive_model import AdditiveModel, BoostingConfig, fit
from tallyhouse.llm.batches import Columns, list_column, with_text_columns
from tallyhouse.llm.text_features import FEATURES, extract_features


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit an additive model to ``labels`` (``doc_id``, ``quality``) using only the texts of ``docs``.

    At most ``max_rows`` labelled rows are sampled by a hash of the id. Features are extracted on the
    executors, so the driver collects the :data:`FEATURES` rather than the texts. Labels other than 0 and 1,
    or with no matching document, are ignored; multiple labels for a document are averaged. With no
    valid labels, all scores are 0.5.
    """

    def compute_features(texts: pa.Array) -> Columns:
        return {
            "features": list_column(
                extract_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        }

    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = with_text_columns(
        labelled_docs, compute_features, "features array<double>"
    ).drop("text")
    sample = (
        features_df.distinct().orderBy(sample_key, "features").limit(max_rows).toArrow()
    )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit(feature_matrix, sample["quality"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, without a shuffle. Null texts are scored as empty strings."""
    return with_text_columns(
        docs,
        lambda texts: {"score": model.probabilities(extract_features(texts))},
        "score double",
    )
