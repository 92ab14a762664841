"""Skew-aware window functions over each key's rows in time order.

A standard window sorts all rows of a key in one task. That is the cheapest plan, so non-skewed keys
use it. Hot keys are partitioned into one-hour slices instead: each slice is processed independently,
and only one row per slice goes to a shared partition to compute the carry-over from earlier slices.
Both paths produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit, when

from rostervault.functions.times import time_bucket
from rostervault.operators.skew import detect_hot_keys_and_count, salted_lookup
from rostervault.session import parallelism

SLICE_SECONDS = 3_600
# Bounds task memory: in hash tables and sort buffers, rows take tens of times their shuffle size.
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering. ``time`` must be non-null and, together with ``ties``, unique per key."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    sliced: bool = False

    def over(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, "Timeline"], DataFrame],
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
    ) -> DataFrame:
        """Detect hot keys and choose a partition count in one scan, then call `run`."""
        is_hot, row_count = detect_hot_keys_and_count(rows, self.keys)
        num_partitions = max(
            row_count // ROWS_PER_TASK + 1, parallelism(rows.sparkSession)
        )
        return self.run(
            rows,
            is_hot,
            transform,
            deduplicate,
            num_partitions if row_count > ROWS_PER_TASK else None,
        )

    def run(
        self,
        rows: DataFrame,
        is_hot: Column | None,
        transform: Callable[[DataFrame, "Timeline"], DataFrame],
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to all rows, slicing keys that match ``is_hot`` (see `detect_hot_keys`).

        ``deduplicate`` first merges rows that tie in the sort order. For hot keys it runs before
        the shuffle. Other keys are shuffled once for both steps, into ``num_partitions``
        partitions or as many as Spark chooses.
        """
        regular_rows = rows if is_hot is None else rows.filter(~is_hot)
        repartition_args = [num_partitions, *self.keys] if num_partitions else self.keys
        regular_result = transform(
            deduplicate(regular_rows.repartition(*repartition_args)), self
        )
        if is_hot is None:
            return regular_result
        hot_rows = deduplicate(rows.filter(is_hot)).withColumn(
            "_slice", time_bucket(self.time, SLICE_SECONDS)
        )
        return regular_result.unionByName(
            transform(hot_rows, replace(self, sliced=True)).drop("_slice")
        )

    def previous(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the latest non-null value among the key's preceding rows."""
        return self._accumulate(
            rows, output_col, value, _last_non_null, coalesce, frame_end=-1
        )

    def carry_forward(
        self, rows: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Forward-fill the latest non-null value up to and including each row (an as-of lookup)."""
        return self._accumulate(
            rows, output_col, value, _last_non_null, coalesce, frame_end=0
        )

    def running_sum(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of a non-null value, including the current row."""
        return self._accumulate(rows, output_col, value, F.sum, _add_carry, frame_end=0)

    def _accumulate(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> DataFrame:
        frame_start = Window.unboundedPreceding
        partition_window = Window.partitionBy(
            *self.keys, *(["_slice"] if self.sliced else [])
        )
        ordered_window = partition_window.orderBy(self.time, *self.ties)
        local_result = aggregate(value).over(
            ordered_window.rowsBetween(frame_start, frame_end)
        )
        if not self.sliced:
            return rows.withColumn(output_col, local_result)

        # Each slice's last row holds the slice total and goes to one shared window partition per
        # key (null _lane). The other rows stay partitioned by slice, where all totals are null.
        is_last = lead(self.time).over(ordered_window).isNull()
        slice_total = aggregate(value).over(
            ordered_window.rowsBetween(frame_start, Window.currentRow)
        )
        carry_partition = when(~is_last, col("_slice"))
        carry_window = (
            Window.partitionBy(*self.keys, "_lane")
            .orderBy("_slice")
            .rowsBetween(frame_start, -1)
        )
        return (
            rows.withColumns(
                {
                    output_col: local_result,
                    "_total": when(is_last, slice_total),
                    "_lane": carry_partition,
                }
            )
            .withColumn("_handed_on", aggregate(col("_total")).over(carry_window))
            .withColumn(
                output_col,
                merge(col(output_col), F.max("_handed_on").over(partition_window)),
            )
            .drop("_total", "_lane", "_handed_on")
        )


def first_at_or_after(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    anchor_time: str,
    event_time: str,
) -> DataFrame:
    """Add the first ``event_time`` at or after each anchor, or null. Expects one anchor per key."""
    joined = salted_lookup(
        anchors, events.select(*keys, event_time).dropna(), keys, "left"
    )
    candidate_time = when(col(event_time) >= col(anchor_time), col(event_time))
    return joined.groupBy(anchors.columns).agg(F.min(candidate_time).alias(event_time))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _add_carry(own: Column, carry: Column) -> Column:
    return own + coalesce(carry, lit(0))
