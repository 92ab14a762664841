"""Global row numbering for a given sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from rostervault.sources.scratch import store

# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_POSITION_BITS = 33


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. Unlike an unpartitioned window, this sorts in parallel.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. The IDs are materialized because recomputation could change the ranges.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = store(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ranking"
    ).rows
    partition_id = shiftright("_id", _POSITION_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = lit(offsets)[partition_id.cast("int")]
    row_index = col("_id") - shiftleft(partition_id, _POSITION_BITS)
    return numbered.withColumn(output_col, offset + row_index + 1).drop("_id")
