"""Win probability and vote share forecasts, trained on earlier elections.

Both models use only features known before the vote: past party performance, candidate status and
endorsements, and the same for opponents. The target election's results are used only for evaluation.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    all_not_null,
    is_true,
    alias_columns,
    null_to_zero,
)
from tallyhouse.operators.candidacies import get_candidacies_by_contest
from tallyhouse.operators.groups import SkewAwareGroups, GroupAggregates
from tallyhouse.schema import CANDIDATE_KEY, FORMER_MEMBER, INCUMBENT
from tallyhouse.session import broadcast_if_small, checkpoint

log = logging.getLogger(__name__)

# Prior for a party's mean label (also the default for unseen parties), and its weight in candidacies.
_UNKNOWN_RECORD, _UNKNOWN_WEIGHT = 0.05, 2
# Floor that keeps every candidate's prediction above zero.
_MIN_SCORE = 0.002
_RIDGE = 1e-4
_QUANTIZATION_SCALE = 2.0**20


@dataclass(frozen=True)
class Forecast:
    """Per-candidate predictions, with the errors of the model and of a uniform baseline.

    Both errors are None if the election has no results yet.
    """

    candidates: DataFrame
    error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class _Target:
    """Training and evaluation settings for a target column that sums to ``total`` in each contest."""

    column: str
    total: float
    prediction: str
    estimator: Callable[[], Estimator]
    inverse_link: Callable[[Column], Column]
    loss: Callable[[Column], Column]


_WIN_TARGET = _Target(
    column="win_smd",
    total=1.0,
    prediction="win_probability",
    estimator=lambda: GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE, tol=0.01
    ),
    inverse_link=lambda log_odds: 1 / (1 + F.exp(-log_odds)),
    loss=lambda residual: residual * residual,
)

_SHARE_TARGET = _Target(
    column="vshare",
    total=100.0,
    prediction="expected_share",
    estimator=lambda: LinearRegression(solver="normal", regParam=_RIDGE),
    inverse_link=lambda share: share,
    loss=F.abs,
)


def predict_district_winners(facts: DataFrame, year: int = 2024) -> Forecast:
    """Predict each candidate's ``win_probability`` with logistic regression and report mean squared error."""
    forecast = _forecast(facts, year, _WIN_TARGET)
    return Forecast(
        forecast.candidates.withColumnRenamed("win_smd", "won"),
        forecast.error,
        forecast.baseline_error,
    )


def predict_vote_share(facts: DataFrame, year: int = 2024) -> Forecast:
    """Predict each candidate's ``expected_share`` with linear regression and report mean absolute error."""
    return _forecast(facts, year, _SHARE_TARGET)


def _forecast(facts: DataFrame, year: int, target: _Target) -> Forecast:
    actual = F.col(target.column).cast("double")
    is_training = (F.col("election_year") < year) & actual.isNotNull()
    label = F.when(
        is_training, F.least(F.greatest(actual / target.total, F.lit(0.0)), F.lit(1.0))
    )
    examples, contests, features = _build_examples(
        facts.filter(F.col("election_year") <= year), target.column, label
    )

    score = target.inverse_link(
        _fit(target.estimator(), examples.filter(all_not_null("label")), features)
    )
    # Integer weights sum exactly, so predictions do not depend on row order.
    weight = (F.greatest(score, F.lit(_MIN_SCORE)) * 1e9).cast("bigint")
    weighted_df = examples.filter(F.col("election_year") == year).withColumn(
        "weight", weight
    )
    predictions = contests.annotate(
        weighted_df, GroupAggregates(all_weights=F.sum("weight"))
    ).withColumn(
        target.prediction, F.col("weight") / F.col("all_weights") * target.total
    )

    error, baseline_error = predictions.agg(
        F.avg(target.loss(F.col(target.prediction) - actual)),
        F.avg(target.loss(F.col("even_share") * target.total - actual)),
    ).first()
    log.info(
        "%s in %d: error %s, against %s for equal rivals",
        target.prediction,
        year,
        error,
        baseline_error,
    )
    output_df = predictions.select(
        "district_code", "name", "party_normalized", target.column, target.prediction
    )
    return Forecast(output_df, error, baseline_error)


def _build_examples(
    facts: DataFrame, target_col: str, label: Column
) -> tuple[DataFrame, SkewAwareGroups, list[str]]:
    """Return the candidacies with their ``label`` and features, the contest groups and the feature names."""
    label_sum = null_to_zero(F.sum(_quantize(label)))
    smoothed_mean = (label_sum + _UNKNOWN_RECORD * _UNKNOWN_WEIGHT) / (
        F.count(label) + _UNKNOWN_WEIGHT
    )
    party_mean = F.greatest(
        F.coalesce("record", F.lit(_UNKNOWN_RECORD)), F.lit(_MIN_SCORE)
    )
    base_features = {
        "record": party_mean,
        "log_record": F.log(party_mean),
        "incumbent": F.col("status").eqNullSafe(INCUMBENT).cast("double"),
        "former_member": F.col("status").eqNullSafe(FORMER_MEMBER).cast("double"),
        "experience": F.log1p(F.least(F.greatest("previous", F.lit(0)), F.lit(20))),
        "on_list": is_true("duplicate").cast("double"),
        "endorsed": F.col("endorsed").cast("double"),
    }
    candidacies, contests = get_candidacies_by_contest(
        facts.withColumn("endorsed", all_not_null("recommended")),
        *(
            "party_normalized",
            "status",
            "previous",
            "duplicate",
            "endorsed",
            target_col,
        ),
    )
    party_means = candidacies.groupBy("party_normalized").agg(
        smoothed_mean.alias("record")
    )
    passthrough_cols = [*CANDIDATE_KEY, "party_normalized", target_col]
    features_df = candidacies.join(
        broadcast_if_small(party_means), "party_normalized", "left"
    ).select(
        *passthrough_cols,
        *(_quantize(feature).alias(name) for name, feature in base_features.items()),
    )
    contest_means = {f"mean_{name}": F.avg(name) for name in base_features}
    annotated_df = contests.annotate(
        features_df, GroupAggregates(rivals=F.count("*"), **contest_means)
    )
    features = {
        "even_share": 1 / F.col("rivals"),
        "record_share": F.col("record") / (F.col("mean_record") * F.col("rivals")),
        **{
            f"{name}_edge": F.col(name) - F.col(f"mean_{name}")
            for name in base_features
        },
    }
    return (
        checkpoint(
            annotated_df.select(
                *passthrough_cols, label.alias("label"), *alias_columns(features)
            )
        ),
        contests,
        list(features),
    )


def _quantize(value: Column) -> Column:
    """Round ``value`` to binary fixed-point precision so sums are exact and independent of row order."""
    return F.rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _fit(estimator: Estimator, train_df: DataFrame, features: list[str]) -> Column:
    """Fit ``estimator`` and return its linear predictor as a Column, or a constant if the labels do not vary."""
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return F.lit(1.0)
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    # Round the coefficients because their low-order bits depend on task completion order.
    terms = (
        F.col(name) * round(float(coef), 6)
        for name, coef in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))
