"""Data quality scorecard with violation counts for every declared table constraint."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from rostervault.model import FOREIGN_KEYS, TableSpec
from rostervault.operators.constraints import find_orphan_keys
from rostervault.operators.frames import union_by_name


def count_constraint_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the ``violating_rows`` count for each declared constraint, including those that pass.

    A primary key shared by n rows counts as n - 1 violations. A foreign key is checked only if
    both its child and parent tables are provided.
    """
    results = []
    for spec, df in tables.items():
        results.append(df.agg(array(*_field_violation_counts(spec)).alias("scores")))
        if spec.key:
            duplicate_count = count("*") - count_distinct(*spec.key)
            result = _constraint_result(
                spec, "primary_key", ", ".join(spec.key), duplicate_count
            )
            results.append(df.agg(array(result).alias("scores")))
    for fk in FOREIGN_KEYS:
        if fk.child in tables and fk.parent in tables:
            orphans = find_orphan_keys(tables[fk.child], tables[fk.parent], fk.column)
            orphan_count = coalesce(F.sum("orphan_rows"), lit(0))
            result = _constraint_result(
                fk.child, "foreign_key", fk.column, orphan_count
            )
            results.append(orphans.agg(array(result).alias("scores")))
    return union_by_name(results).select(inline("scores"))


def _field_violation_counts(spec: TableSpec) -> Iterator[Column]:
    for field in spec.fields:
        column = col(field.name)
        violation_conditions = {}
        if field.required:
            violation_conditions["not_null"] = column.isNull()
        if field.max_length:
            violation_conditions["max_length"] = length(column) > field.max_length
        if field.allowed:
            violation_conditions["allowed_values"] = ~column.isin(*field.allowed)
        for rule, is_violation in violation_conditions.items():
            yield _constraint_result(spec, rule, field.name, count_if(is_violation))


def _constraint_result(
    spec: TableSpec, rule: str, column_names: str, violations: Column
) -> Column:
    return struct(
        lit(spec.name).alias("table_name"),
        lit(rule).alias("rule"),
        lit(column_names).alias("column_names"),
        violations.alias("violating_rows"),
    )
