"""Cluster groups by member acquisition, retention and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

from rostervault.functions.events import is_event, is_join, is_leave
from rostervault.model import ADD, PAIR
from rostervault.operators.frames import union_by_name
from rostervault.sources.scratch import store

NUM_SEGMENTS = 5
_SHARE_COLUMNS = ("invited_share", "leave_share", "writer_share")
_SEED = 1
_MAX_ITERATIONS = 50
# In standard deviations. Smaller centroid shifts reassign very few groups.
_TOLERANCE = 0.01


def group_traits(log: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Return each group's member count and the shares who were invited, left and posted."""
    is_invited = is_event(ADD) & col("user_id_from").isNotNull()
    flags = union_by_name(
        [
            log.select(*PAIR, is_join(), is_invited, is_leave()).toDF(
                *PAIR, "member", *_SHARE_COLUMNS[:2]
            ),
            dialogs.select(*PAIR, lit(True).alias("writer_share")).dropna(),
        ]
    )
    members = flags.groupBy(PAIR).agg(
        *(bool_or(c).alias(c) for c in ("member", *_SHARE_COLUMNS))
    )
    shares = [(count_if(name) / count("*")).alias(name) for name in _SHARE_COLUMNS]
    return (
        members.filter("member")
        .groupBy("group_id")
        .agg(count("*").alias("members"), *shares)
    )


def segment(features_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardized shares and log size."""
    features = {
        "size": F.log("members"),
        **{name: col(name) for name in _SHARE_COLUMNS},
    }
    feature_stats = {
        name: struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
        for name, value in features.items()
    }
    groups = store(features_df, "group-traits", **feature_stats)
    standardized = [
        (features[name] - mean) / stddev
        for name, (mean, stddev) in sorted(groups.totals.items())
        if stddev
    ]
    if not standardized:
        return groups.rows.withColumn("segment", lit(0))
    vectors = groups.rows.withColumn("features", array_to_vector(array(*standardized)))
    k_means = KMeans(
        k=num_segments,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")
