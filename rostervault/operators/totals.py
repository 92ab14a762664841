"""Group-level aggregates joined back to each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from rostervault.operators.skew import fits_broadcast
from rostervault.sources.scratch import store


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    max_groups: int | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add aggregates by non-null keys. Unlike a window, this never needs a whole group in one task.

    The aggregates are materialized and joined back, using a broadcast if they are small and
    otherwise a join whose skewed partitions Spark can split. For numeric keys and aggregates, a
    small enough ``max_groups`` allows a broadcast without materializing. ``rows`` is scanned twice.
    """
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if max_groups is not None and fits_broadcast(aggregated, max_groups):
        return rows.join(broadcast(aggregated), list(keys))
    return rows.join(store(aggregated, "totals").lookup(), list(keys))
