"""Helpers for running Python UDFs over size-limited Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rostervault.sources.shipping import ship_library

# Processing a batch takes tens of times its size in memory; Spark's default is too large for text.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    ship_library(spark)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a UDF from a function that operates on Arrow arrays."""
    prepare_workers(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply, return_type)


def row_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` once per row, transferring data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = map(func, *(column.to_pylist() for column in columns))
        return pa.array(list(results), arrow_type)

    return batch_udf(apply, return_type)


def int_array_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Like `row_udf`, but for large integer arrays without nulls, passed as NumPy arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        rows = (
            [cell.values.to_numpy().astype(np.int64) for cell in row]
            for row in zip(*columns)
        )
        return pa.array([func(*row) for row in rows], arrow_type)

    return batch_udf(apply, return_type)
