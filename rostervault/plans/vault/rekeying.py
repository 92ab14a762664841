"""Migrate the vault from 60-bit keys, which collide at about a billion keys, to full MD5 digests.

A digest is several times longer than its business ID, so rows are joined, stored, sorted and
counted using business IDs, which are only hashed in the final step.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, unhex, when

from rostervault.errors import ConstraintViolationError
from rostervault.functions.keys import md5_hash_key
from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    GROUP_HUB,
    HUB_PAIR,
    LINK_KEY,
    USER_HUB,
    VAULT_TABLES,
    Field,
    TableSpec,
)
from rostervault.operators.frames import union_by_name
from rostervault.operators.skew import count_copies, prepare_for_skew_join
from rostervault.session import map_concurrently, scoped_settings
from rostervault.sources.scratch import SizedFrame, MaterializedFrame, store
from rostervault.sources.warehouse import Warehouse

REKEYED = "rekeyed"
ORPHAN = "orphan"
AMBIGUOUS = "ambiguous"

_PARENT_TABLES = {
    "hk_user_id": USER_HUB,
    "hk_group_id": GROUP_HUB,
    LINK_KEY: ACTIVITY_LINK,
}
_BUSINESS_ID_COLUMNS = {key: f"id_of_{key}" for key in HUB_PAIR}
# One open writer for each of the three statuses lets a task write partitions without sorting.
# Spark falls back to sorting once it reaches this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def with_full_keys(spec: TableSpec) -> TableSpec:
    """Return the post-migration table spec, with the migrated keys typed as strings."""
    fields = (
        replace(f, type="string") if f.name in _PARENT_TABLES else f
        for f in spec.fields
    )
    return replace(spec, fields=tuple(fields))


def make_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for unresolved rows: the original columns plus a status."""
    status = Field(
        "status", "string", f"Why the row has no new key: {ORPHAN} or {AMBIGUOUS}"
    )
    return TableSpec(f"{spec.name}_untraced", (*spec.fields, status))


def rekey(source: Warehouse, target: Warehouse, load: Load) -> DataFrame:
    """Write the vault to ``target`` with full-length keys; return row counts by old and new key.

    A row is quarantined as an orphan if a key resolves to no business ID, or as ambiguous if several
    pairs share its link key. Raises `ConstraintViolationError` if a written key has no parent.
    """
    hubs, valid_hubs = {}, {}
    for key, name in _BUSINESS_ID_COLUMNS.items():
        hub = source.read(_PARENT_TABLES[key]).withColumn(
            name, col(key.removeprefix("hk_"))
        )
        row_count, key_count = hub.agg(count("*"), count_distinct(key)).first()
        hubs[key] = SizedFrame(hub.select(key, name), row_count, 0)
        # Skip the lookup for a hub with unique, non-null keys: each row would only match itself.
        if key_count == row_count:
            valid_hubs[_PARENT_TABLES[key]] = hub.withColumn("status", lit(REKEYED))
    unresolved_specs = [spec for spec in VAULT_TABLES if spec not in valid_hubs]
    resolved_dfs = valid_hubs | _resolve_business_ids(source, unresolved_specs, hubs)

    def migrate_table(spec: TableSpec) -> DataFrame:
        df = resolved_dfs[spec]
        is_rekeyed = col("status") == REKEYED
        key_col = spec.columns[0]
        new_keys = {
            key: _build_full_key(key) for key in _PARENT_TABLES if key in spec.columns
        }
        target.table(with_full_keys(spec)).rewrite(
            df.filter(is_rekeyed), load, derived=new_keys
        )
        target.table(make_quarantine_spec(spec)).replace(df.filter(~is_rekeyed), load)
        id_cols = (
            _BUSINESS_ID_COLUMNS.values()
            if key_col == LINK_KEY
            else [_BUSINESS_ID_COLUMNS[key_col]]
        )
        business_ids = (when(is_rekeyed, col(name)).alias(name) for name in id_cols)
        keys_df = df.select(key_col, *business_ids, "status")
        if spec in valid_hubs:
            counts_df = keys_df.withColumn("row_count", lit(1).cast("bigint"))
        else:
            # Encode the most common status as null, which takes no space in a task's hash table.
            keys_df = keys_df.replace(REKEYED, None, "status")
            counts_df = count_copies(keys_df, "row_count").fillna(REKEYED, "status")
        return counts_df.select(
            lit(spec.name).alias("table_name"),
            col(key_col).alias("old_key"),
            when(is_rekeyed, new_keys[key_col]).alias("new_key"),
            "status",
            "row_count",
        )

    summary_df = union_by_name(
        map_concurrently(source.spark, migrate_table, VAULT_TABLES)
    )
    _check_referential_integrity(target)
    return summary_df


def _build_full_key(key: str) -> Column:
    parts = (
        map(_build_full_key, HUB_PAIR)
        if key == LINK_KEY
        else [_BUSINESS_ID_COLUMNS[key]]
    )
    return md5_hash_key(*parts)


def _resolve_business_ids(
    source: Warehouse, specs: list[TableSpec], hubs: dict[str, SizedFrame]
) -> dict[TableSpec, DataFrame]:
    """Resolve each table's hash keys to business IDs and add a ``status`` column.

    Results are stored partitioned by status, so the quarantine write scans only the rows it needs.
    """

    def resolve_table(spec: TableSpec) -> MaterializedFrame:
        df = source.read(spec)
        resolved_df = (
            _with_link_ids(df, link)
            if spec == AUTH_HISTORY
            else _with_hub_ids(df, hubs)
        )
        return store(resolved_df, "traced", ["status"])

    other_specs = [spec for spec in specs if spec != ACTIVITY_LINK]
    with scoped_settings(source.spark, _CONCURRENT_WRITER_SETTINGS):
        link = resolve_table(ACTIVITY_LINK)
        resolved = map_concurrently(source.spark, resolve_table, other_specs)
    return {ACTIVITY_LINK: link.rows} | {
        spec: table.rows for spec, table in zip(other_specs, resolved)
    }


def _with_hub_ids(df: DataFrame, hubs: dict[str, SizedFrame]) -> DataFrame:
    df = df.withColumn("status", lit(REKEYED))
    for key in [key for key in HUB_PAIR if key in df.columns]:
        hub = hubs[key].lookup().withColumnRenamed(key, "parent")
        status = when(col("parent").isNull(), ORPHAN).otherwise(col("status"))
        joined_df = df.join(hub, col(key) == col("parent"), "left")
        df = joined_df.withColumn("status", status).drop("parent")
    return df


def _with_link_ids(df: DataFrame, link: MaterializedFrame) -> DataFrame:
    has_multiple_users, has_multiple_groups = (
        F.min(key) != F.max(key) for key in HUB_PAIR
    )
    status = (
        when(has_multiple_users | has_multiple_groups, AMBIGUOUS)
        .when(bool_or(col("status") == ORPHAN), ORPHAN)
        .otherwise(REKEYED)
    )
    business_ids = (F.min(name).alias(name) for name in _BUSINESS_ID_COLUMNS.values())
    ids_by_key = link.rows.groupBy(LINK_KEY).agg(status.alias("status"), *business_ids)
    pairs = SizedFrame(
        prepare_for_skew_join(ids_by_key, LINK_KEY), link.count, link.text_bytes
    )
    return df.join(pairs.lookup(), LINK_KEY, "left").fillna(ORPHAN, "status")


def _check_referential_integrity(target: Warehouse) -> None:
    target_dfs = {spec: target.read(with_full_keys(spec)) for spec in VAULT_TABLES}

    def select_keys(spec: TableSpec, key: str) -> DataFrame:
        is_parent = lit(spec == _PARENT_TABLES[key]).alias("is_parent")
        return target_dfs[spec].select(unhex(key).alias("key"), is_parent)

    orphan_keys = union_by_name(
        union_by_name(
            select_keys(spec, key) for spec in VAULT_TABLES if key in spec.columns
        )
        .groupBy("key")
        .agg(bool_or("is_parent").alias("has_parent"))
        .filter("key IS NULL OR NOT has_parent")
        for key in _PARENT_TABLES
    )
    if orphan_count := orphan_keys.count():
        raise ConstraintViolationError(
            f"{orphan_count} keys of the rekeyed vault have no parent"
        )
