"""Common DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation replaces a chain of outer joins, and allows partial
    aggregation of hot keys before the shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top k rows per key, ranked from 1.

    Spark applies this limit within each task before the shuffle, so a hot key shuffles at most
    k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated only once, where it is selected.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same
    line several times. Spark cannot push the filter below a generator.
    """
    return explode(array(expr))
