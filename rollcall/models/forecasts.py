"""Outcome and absence forecasts, trained on data before a cutoff and evaluated on the rest."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import votes
from rollcall.functions.dates import day_of, timestamp_ntz_literal
from rollcall.functions.text import words
from rollcall.operators.ballots import (
    repartition_by_chamber,
    counted_ballots,
    with_outcome,
)
from rollcall.workspace import materialize

log = logging.getLogger(__name__)

CUTOFF = datetime(2025, 1, 1)

# Training stops early on convergence. Reaching this limit logs a warning.
MAX_ITERATIONS = 100

_WORD_FEATURES = 2**15
_L2_REG_PARAM = 0.002

# Smoothing prior: members with no history are assumed to have this rate over this many ballots.
_PRIOR_ABSENCE_RATE = 0.1
_PRIOR_BALLOTS = 30
_RECENT_DAYS = 45


class Forecast(NamedTuple):
    """Scored rows, one row of evaluation metrics, and the model (None if it could not be fit)."""

    scored: DataFrame
    quality: DataFrame
    model: PipelineModel | None


def _fit(
    encoder: Transformer, train_df: DataFrame, max_iterations: int
) -> PipelineModel | None:
    """Fit a weighted logistic regression on ``label``. Return None unless both classes occur."""
    train_df = materialize(train_df)
    if train_df.select("label").distinct().count() < 2:
        return None
    regression = LogisticRegression(
        weightCol="weight",
        maxIter=max_iterations,
        tol=1e-5,
        regParam=_L2_REG_PARAM,
        standardization=False,
    )
    model = Pipeline(stages=[encoder, regression]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "the regression has not settled after %d iterations", max_iterations
        )
    return model


def _with_probability(
    df: DataFrame, model: PipelineModel | None, output_col: str
) -> DataFrame:
    if model is None:
        return df.withColumn(output_col, F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def _evaluate_forecast(
    scored: DataFrame, label_col: str, probability_col: str, model: PipelineModel | None
) -> Forecast:
    scored = materialize(scored)
    label = F.col(label_col).cast("double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    auc = evaluator.evaluate(scored.withColumn("label", label))
    metrics = scored.agg(
        F.count("*").alias("n_scored"),
        F.avg(label).alias("base_rate"),
        F.when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        F.avg((F.col(probability_col) - label) ** 2).alias("brier_score"),
    )
    return Forecast(scored, metrics, model)


def predict_outcomes(
    votings: DataFrame, cutoff: datetime = CUTOFF, max_iterations: int = MAX_ITERATIONS
) -> Forecast:
    """Predict ``p_pass`` for each decided voting at or after the cutoff, using only its title."""
    passed = F.col("outcome") == votes.PASSED
    decided = with_outcome(votings).dropna(subset=["voted_at", "outcome"])
    tokenized = decided.withColumn("words", words(F.coalesce("title", F.lit(""))))
    is_past = F.col("voted_at") < timestamp_ntz_literal(cutoff)
    model = _fit(
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_FEATURES,
            binary=True,
        ),
        tokenized.filter(is_past).select(
            "words", passed.cast("double").alias("label"), F.lit(1.0).alias("weight")
        ),
        max_iterations,
    )
    scored = _with_probability(tokenized.filter(~is_past), model, "p_pass")
    return _evaluate_forecast(
        scored.select("voting_id", passed.alias("passed"), "p_pass"),
        "passed",
        "p_pass",
        model,
    )


def _absence_history_features() -> dict[str, Column]:
    """Compute each member's overall and recent log odds of absence, using only earlier days."""
    member_window = Window.partitionBy("member_id").orderBy(F.unix_date("day"))

    def smoothed_rate(start_offset: int, prior: Column) -> Column:
        lookback_window = member_window.rangeBetween(start_offset, -1)
        n_absent = F.zeroifnull(F.sum("n_absent").over(lookback_window))
        n_ballots = F.zeroifnull(F.sum("n_ballots").over(lookback_window))
        return (n_absent + prior * _PRIOR_BALLOTS) / (n_ballots + _PRIOR_BALLOTS)

    overall_rate = smoothed_rate(Window.unboundedPreceding, F.lit(_PRIOR_ABSENCE_RATE))
    rates = {
        "overall": overall_rate,
        "recent": smoothed_rate(-_RECENT_DAYS, overall_rate),
    }
    return {name: F.round(F.log(rate / (1 - rate)), 1) for name, rate in rates.items()}


def predict_absences(
    votings: DataFrame, cutoff: datetime = CUTOFF, max_iterations: int = MAX_ITERATIONS
) -> Forecast:
    """Predict ``p_absent`` for each ballot at or after the cutoff from history and time features.

    The features are discretized, so the training set aggregates to a few thousand weighted rows
    regardless of the number of ballots.
    """
    time_columns = {
        "day": day_of("voted_at"),
        "after_hours": ~F.hour("voted_at").between(8, 19),
        "is_past": F.col("voted_at") < timestamp_ntz_literal(cutoff),
    }
    dated_votings = votings.filter(F.isnotnull("voted_at")).withColumns(time_columns)
    group_keys = ["member_id", *time_columns]
    attendance = materialize(
        counted_ballots(repartition_by_chamber(dated_votings), "vote_code")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_ballots"), *votes.tally_aggregates("n_absent"))
        .withColumns(
            _absence_history_features() | {"end_of_week": F.weekday("day") >= 4}
        )
    )
    feature_cols = ["overall", "recent", "after_hours", "end_of_week"]
    n_absent = F.sum("n_absent")
    train_df = (
        attendance.filter("is_past")
        .groupBy(*feature_cols)
        .agg(F.array(F.sum("n_ballots") - n_absent, n_absent).alias("by_label"))
        .select(*feature_cols, F.posexplode("by_label").alias("label", "weight"))
        .filter("weight > 0")
        .sortWithinPartitions(*feature_cols, "label")
    )
    model = _fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        train_df,
        max_iterations,
    )
    predictions = _with_probability(attendance.filter("NOT is_past"), model, "p_absent")
    ballots = counted_ballots(dated_votings.filter("NOT is_past"), "vote_code")
    absent = F.col("vote_code").eqNullSafe(votes.ABSENT).alias("absent")
    scored = ballots.join(predictions.hint("merge"), group_keys, "left")
    return _evaluate_forecast(
        scored.select("voting_id", "member_id", absent, "p_absent"),
        "absent",
        "p_absent",
        model,
    )
