"""Streaming query runner that writes micro-batches to tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rostervault.lineage import Load
from rostervault.session import parallelism, scoped_settings

BatchWriter = Callable[[DataFrame, Load], None]

# Rows can arrive months late and must not be dropped, so the jobs set no watermark and state
# grows with the number of keys. RocksDB keeps that state on disk and checkpoints only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query with a given checkpoint location and trigger.

    Without an ``interval`` such as "1 minute", the query processes all available data and stops.
    Restarting with the same checkpoint resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, batch_writer: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its load run to ``batch_writer``.

        Retries are idempotent: a batch keeps its load name, and tables commit each load only once.
        """
        spark = stream_df.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint never reuses load names.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_writer(batch_df, Load(f"stream-{query_id}-{batch_id}"))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(parallelism(spark))}
        with scoped_settings(spark, {**_STATE_STORE_SETTINGS, **shuffle_settings}):
            return writer.option("checkpointLocation", self.checkpoint).start()
