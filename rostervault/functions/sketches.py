"""HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2^14 registers use at most 16 KiB and give a standard error of 0.8%. Low-cardinality sets use
# far less space and are counted almost exactly.
SKETCH_BITS = 14


def distinct_sketch(value: Column | str, precision: int = SKETCH_BITS) -> Column:
    """Aggregate the distinct non-null values into a mergeable HLL sketch."""
    return hll_sketch_agg(value, precision)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch, independent of row order and partitioning."""
    # Union the sketch with itself, because unmerged sketches use an order-dependent estimator.
    return hll_sketch_estimate(hll_union(sketch, sketch))
