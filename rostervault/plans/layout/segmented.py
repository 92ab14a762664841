"""A warehouse that keeps its staging, link and satellite tables bucketed by key across loads.

The link and satellite are bucketed identically, so incoming rows are compared with existing ones
bucket by bucket. The satellite is not shuffled, regardless of the size of the increment.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rostervault.lineage import Load
from rostervault.model import (
    ACTIVITY_LINK,
    AUTH_HISTORY,
    GROUP_LOG,
    LINK_KEY,
    LOG_COLUMNS,
    PAIR,
    TableSpec,
)
from rostervault.operators.skew import repeat_rows, prepare_for_skew_join
from rostervault.plans.layout.clustering import choose_bucket_count
from rostervault.plans.vault import increments
from rostervault.plans.vault.increments import Hubs
from rostervault.session import map_concurrently
from rostervault.sources import catalog

BUCKET_KEYS = {GROUP_LOG: PAIR, ACTIVITY_LINK: [LINK_KEY], AUTH_HISTORY: [LINK_KEY]}


@dataclass(frozen=True)
class BucketedWarehouse:
    """The three bucketed tables in a namespace. Unlike `Warehouse`, does not track load names."""

    spark: SparkSession
    namespace: str

    def create(
        self,
        root: str,
        link: DataFrame,
        history: DataFrame,
        num_buckets: int | None = None,
    ) -> None:
        """Recreate the tables under ``root`` and populate the link and satellite."""
        num_buckets = num_buckets or choose_bucket_count(history)
        seed_data = {ACTIVITY_LINK: link, AUTH_HISTORY: history}
        catalog.create_namespace(self.spark, self.namespace, root)
        for spec, keys in BUCKET_KEYS.items():
            catalog.recreate_bucketed_table(
                self.spark, self.namespace, spec, root, keys, num_buckets
            )
        map_concurrently(
            self.spark, lambda spec: self.insert(spec, seed_data[spec]), seed_data
        )

    def exists(self) -> bool:
        return all(
            self.spark.catalog.tableExists(self._name(spec)) for spec in BUCKET_KEYS
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self._name(spec))

    def insert(self, spec: TableSpec, df: DataFrame, overwrite: bool = False) -> None:
        """Insert rows into a bucketed table. Missing columns get the table's default values."""
        projected = df.select([name for name in spec.columns if name in df.columns])
        catalog.insert_bucketed(
            projected, self._name(spec), BUCKET_KEYS[spec], overwrite
        )

    def load(self, batch: DataFrame, hubs: Hubs, load: Load) -> None:
        """Overwrite staging with the batch's five log columns, then load the vault from staging."""
        self.insert(GROUP_LOG, batch.select(LOG_COLUMNS), overwrite=True)
        log = self.read(GROUP_LOG)
        links = increments.new_links(log, hubs, self.read(ACTIVITY_LINK))
        self.insert(ACTIVITY_LINK, load.stamp(links))
        history = increments.new_history(
            log, hubs, *map(self.read, (ACTIVITY_LINK, AUTH_HISTORY))
        )
        self.insert(AUTH_HISTORY, load.stamp(repeat_rows(history)))

    def describe_staged_pairs(self, hubs: Hubs) -> DataFrame:
        """Return the lineage columns and per-table row counts for each staged group-user pair."""
        log = self.read(GROUP_LOG)
        history_counts = self.read(AUTH_HISTORY).groupBy(LINK_KEY).count()
        vault_counts = (
            increments.linked_pairs(log, hubs, self.read(ACTIVITY_LINK))
            .rows.join(
                prepare_for_skew_join(history_counts, LINK_KEY), LINK_KEY, "left"
            )
            .groupBy(PAIR)
            .agg(
                F.sum("link_copies").alias("link_rows"),
                F.sum("count").alias("history_rows"),
            )
        )
        lineage_cols = (F.max(name).alias(name) for name in ("load_dt", "load_src"))
        staged_counts = log.groupBy(PAIR).agg(
            count("*").alias("staged_rows"), *lineage_cols
        )
        return staged_counts.join(vault_counts, PAIR, "left").fillna(
            0, ["link_rows", "history_rows"]
        )

    def _name(self, spec: TableSpec) -> str:
        return catalog.table_name(self.namespace, spec.name)
