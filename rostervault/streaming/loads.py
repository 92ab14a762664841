"""Streaming loads into staging and the vault.

The target table is the only state these jobs need: each micro-batch is deduplicated against it,
so late or redelivered rows are loaded exactly once. Each micro-batch also rereads the vault's
hubs to pick up users and groups added while the stream is running.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rostervault.lineage import Load
from rostervault.plans.staging.file_load import (
    MAX_REJECTS,
    parse_files,
    validate_parsed_rows,
    stage_validated_rows,
)
from rostervault.plans.vault.increments import Hubs
from rostervault.plans.vault.loads import load_history, load_link
from rostervault.sources.files import FolderFiles, PackedFiles
from rostervault.sources.scratch import scratch_scope
from rostervault.sources.warehouse import Warehouse
from rostervault.streaming.runner import StreamRunner


def stage_arriving_files(
    files_df: DataFrame,
    staging: Warehouse,
    runner: StreamRunner,
    source_dir: str | None = None,
    max_rejects: int = MAX_REJECTS,
) -> StreamingQuery:
    """Append each incoming file's valid lines to staging and its invalid lines to the rejects.

    ``files_df`` streams either packed files or the keys of plain files in ``source_dir``.
    """

    def write_batch(batch_df: DataFrame, load_run: Load) -> None:
        with scratch_scope():
            batch_files = (
                FolderFiles(staging.spark, source_dir, batch_df)
                if source_dir
                else PackedFiles(batch_df)
            )
            validation_result = validate_parsed_rows(
                parse_files(batch_files), staging, load_run, max_rejects
            )
            stage_validated_rows(validation_result, staging, load_run, append=True)

    return runner.start(files_df, write_batch)


def keep_link_current(
    log_df: DataFrame, vault: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Append new user-group pairs from a log stream to the link table."""

    def write_batch(batch_df: DataFrame, load_run: Load) -> None:
        with scratch_scope():
            load_link(batch_df, Hubs.read(vault.spark, vault.root), vault, load_run)

    return runner.start(log_df, write_batch)


def keep_history_current(
    log_df: DataFrame, vault: Warehouse, runner: StreamRunner
) -> StreamingQuery:
    """Append events for linked pairs to the satellite, deduplicating with null-safe equality."""

    def write_batch(batch_df: DataFrame, load_run: Load) -> None:
        with scratch_scope():
            load_history(
                batch_df,
                Hubs.read(vault.spark, vault.root),
                vault,
                load_run,
                idempotent=True,
            )

    return runner.start(log_df, write_batch)
