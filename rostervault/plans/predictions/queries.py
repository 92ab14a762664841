"""Entry points that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rostervault.model import DIALOGS, GROUP_LOG
from rostervault.plans.predictions import outcomes, segments
from rostervault.plans.predictions.abuse import rank_inviters
from rostervault.plans.predictions.forecast import (
    FORECAST_DAYS,
    FORECAST_START,
    forecast_joins,
)
from rostervault.plans.predictions.outcomes import ScoringPeriod
from rostervault.plans.predictions.recommendations import (
    TRAINING_CUTOFF,
    NUM_RECOMMENDATIONS,
    recommend,
)
from rostervault.sources.tables import read_table, read_tables


def predict_member_writes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = ScoringPeriod.start,
    end: date = ScoringPeriod.end
) -> DataFrame:
    """Predict at join time whether a new member will post within two weeks."""
    log, dialogs = read_tables(spark, data_dir, GROUP_LOG, DIALOGS)
    return outcomes.predict_writing(log, dialogs, ScoringPeriod(start, end))


def predict_early_leave(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = ScoringPeriod.start,
    end: date = ScoringPeriod.end
) -> DataFrame:
    """Predict at join time whether a new member will leave within thirty days."""
    return outcomes.predict_leaving(
        read_table(spark, data_dir, GROUP_LOG), ScoringPeriod(start, end)
    )


def recommend_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    before: date = TRAINING_CUTOFF,
    count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend groups that each user has not yet joined (five by default)."""
    return recommend(read_table(spark, data_dir, GROUP_LOG), before, count)


def segment_groups(
    spark: SparkSession, data_dir: str, *, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster groups into segments (five by default) by size and invite, leave and post rates."""
    features = segments.group_traits(*read_tables(spark, data_dir, GROUP_LOG, DIALOGS))
    return segments.segment(features, count)


def forecast_group_joins(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast each group's new members over the next four weeks."""
    return forecast_joins(read_table(spark, data_dir, GROUP_LOG), start, days)


def detect_invite_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inviters by abuse signals: bursts, no shared groups, early leaves and inactivity."""
    return rank_inviters(*read_tables(spark, data_dir, GROUP_LOG, DIALOGS))
