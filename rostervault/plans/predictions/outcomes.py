"""Predict new members' outcomes at join time.

All features are point-in-time correct: they use only the join events and earlier rows. An earlier
member's outcome is used only from the day after its prediction horizon ends.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    exp,
    lit,
    log1p,
    to_date,
    when,
)

from rostervault.functions.events import is_leave
from rostervault.functions.times import time_bucket, timestamp_ntz_literal
from rostervault.model import PAIR
from rostervault.operators.frames import union_by_name
from rostervault.operators.timeline import first_at_or_after
from rostervault.plans.membership.joins import first_joins, with_inviter_membership
from rostervault.sources.scratch import store

WRITE_HORIZON = timedelta(days=14)
LEAVE_HORIZON = timedelta(days=30)

# Pseudo-count used to smooth each entity's historical rate toward the global rate.
_PRIOR_EXAMPLES = 3
_INVITE_RATE_WINDOW_MINUTES = 30
_REGULARIZATION = 1e-3
_ENTITY_COLUMNS = ("group_id", "user_id", "inviter")


@dataclass(frozen=True)
class ScoringPeriod:
    """Date range of the joins to score. The model is trained on outcomes known by ``start``."""

    start: date = date(2024, 3, 1)
    end: date = date(2024, 6, 1)


def with_outcome(
    joins: DataFrame, events: DataFrame, horizon: timedelta, name: str
) -> DataFrame:
    """Add a 0/1 label: whether the pair has an event ``datetime`` within ``horizon`` of joining."""
    first_events = first_at_or_after(joins, events, PAIR, "joined_at", "datetime")
    in_horizon = col("datetime") < col("joined_at") + lit(horizon)
    return first_events.withColumn(name, when(in_horizon, 1).otherwise(0)).drop(
        "datetime"
    )


def predict_writing(
    log: DataFrame, dialogs: DataFrame, period: ScoringPeriod = ScoringPeriod()
) -> DataFrame:
    """Predict ``write_probability``, the chance a new member posts in the group within 14 days."""
    messages = dialogs.withColumnRenamed("message_ts", "datetime")
    scores = _predict(log, messages, WRITE_HORIZON, period)
    return scores.withColumnRenamed("probability", "write_probability")


def predict_leaving(
    log: DataFrame, period: ScoringPeriod = ScoringPeriod()
) -> DataFrame:
    """Predict ``leave_probability``, the chance a new member leaves the group within 30 days."""
    scores = _predict(log, log.filter(is_leave()), LEAVE_HORIZON, period)
    return scores.withColumnRenamed("probability", "leave_probability")


def _predict(
    log: DataFrame, events: DataFrame, horizon: timedelta, period: ScoringPeriod
) -> DataFrame:
    joined_at = col("joined_at")
    is_training = joined_at + lit(horizon) <= timestamp_ntz_literal(period.start)
    joins = first_joins(log.filter(col("datetime") < timestamp_ntz_literal(period.end)))
    labelled = with_outcome(joins, events, horizon, "label").withColumn(
        "day", to_date(joined_at)
    )
    examples = store(labelled, "examples", rate=avg(when(is_training, col("label"))))
    base_rate = examples.totals["rate"]
    if base_rate in (None, 0, 1):
        # Training requires both classes, so fall back to a constant prediction.
        df = examples.rows
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        df = store(
            _build_features(examples.rows, events, horizon, base_rate), "features"
        ).rows
        examples.discard()
        probability = _fit(
            df.filter(is_training), df.drop(*PAIR, "joined_at", "label").columns
        )
    scoring_df = df.filter(joined_at >= timestamp_ntz_literal(period.start))
    return scoring_df.select(*PAIR, "joined_at", probability.alias("probability"))


def _build_features(
    examples: DataFrame, events: DataFrame, horizon: timedelta, base_rate: float
) -> DataFrame:
    one = lit(1)
    matured_labels = examples.withColumns(
        {"day": date_add("day", horizon.days), "seen": one, "hits": col("label")}
    )
    active_days = events.select("user_id", to_date("datetime").alias("day")).distinct()
    df = _with_invite_rate(with_inviter_membership(examples), examples)
    features = {
        "created": col("join_type") == "created",
        "invited": col("join_type") == "invited",
        "inviter_was_member": col("inviter_was_member"),
        "inviter_pace": log1p("pace"),
    }
    for entity_col in _ENTITY_COLUMNS:
        facts = matured_labels.select(entity_col, "day", "seen", "hits")
        if entity_col == "user_id":
            facts = union_by_name([facts, active_days.withColumn("active_days", one)])
            features["user_habit"] = log1p("user_id_active_days")
        df = df.join(
            _sum_prior_days(examples, facts, entity_col), [entity_col, "day"], "left"
        )
        total = col(f"{entity_col}_seen")
        positives = col(f"{entity_col}_hits")
        # The entity's smoothed log odds relative to the global odds; 0 if it has no history.
        features[f"{entity_col}_record"] = log1p(
            positives / (_PRIOR_EXAMPLES * base_rate)
        ) - log1p((total - positives) / (_PRIOR_EXAMPLES * (1 - base_rate)))
        features[f"{entity_col}_experience"] = log1p(total)
    values = [
        coalesce(c.cast("double"), lit(0.0)).alias(name) for name, c in features.items()
    ]
    return df.select(*PAIR, "joined_at", "label", *values)


def _sum_prior_days(
    examples: DataFrame, facts: DataFrame, entity_col: str
) -> DataFrame:
    """Sum ``facts`` over all preceding days for each entity and day in ``examples``.

    Facts are pre-aggregated by day, so even the largest group's window has one row per day.
    """
    measures = facts.drop(entity_col, "day").columns
    example_days = examples.select(entity_col, "day", lit(True).alias("asked"))
    daily_totals = (
        union_by_name([facts, example_days])
        .dropna(subset=[entity_col, "day"])
        .groupBy(entity_col, "day")
        .agg(
            F.max("asked").alias("asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    window = (
        Window.partitionBy(entity_col)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sums = [
        F.sum(name).over(window).alias(f"{entity_col}_{name}") for name in measures
    ]
    return (
        daily_totals.select(entity_col, "day", "asked", *prior_sums)
        .filter("asked")
        .drop("asked")
    )


def _with_invite_rate(df: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the number of users the inviter added in the 30 minutes before the join minute."""
    minute = time_bucket("joined_at", 60)
    window = (
        Window.partitionBy("inviter")
        .orderBy("minute")
        .rangeBetween(-_INVITE_RATE_WINDOW_MINUTES, -1)
    )
    invite_rates = (
        examples.filter(col("inviter").isNotNull())
        .groupBy("inviter", minute.alias("minute"))
        .count()
        .select("inviter", "minute", F.sum("count").over(window).alias("pace"))
        .dropna()
    )
    return df.withColumn("minute", minute).join(
        invite_rates, ["inviter", "minute"], "left"
    )


def _fit(training_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training_df
    )
    model = LogisticRegression(regParam=_REGULARIZATION).fit(
        vectors.select("features", "label")
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
