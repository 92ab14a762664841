"""Clean and stage a raw log export that is already split into string columns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_csv, when

from rostervault.errors import RejectLimitExceededError
from rostervault.functions.text import normalize, truncate_text, strip
from rostervault.functions.values import parse_timestamp, scrub_timestamp
from rostervault.lineage import Load
from rostervault.model import EVENTS, GROUP_LOG, LOG_COLUMNS, LOG_FIELDS
from rostervault.operators.parsing import (
    REASON,
    DEFAULT_FORMAT,
    CsvFormat,
    parse_fields,
)
from rostervault.plans.staging.file_load import (
    MAX_REJECTS,
    validate_parsed_rows,
    show_rejects,
)
from rostervault.sources.warehouse import Warehouse
from rostervault.sources.writers import BULK_CSV_DIALECT

logger = logging.getLogger(__name__)


def parse_with_rejects(raw_df: DataFrame, csv: CsvFormat = DEFAULT_FORMAT) -> DataFrame:
    """Cast the log's string columns, keeping each reject's raw values as CSV in ``rejected_data``."""
    parsed_df = parse_fields(
        raw_df.withColumn("_raw", struct(*LOG_COLUMNS)), LOG_FIELDS, csv
    )
    raw_line = when(col(REASON).isNotNull(), to_csv("_raw", BULK_CSV_DIALECT))
    return parsed_df.withColumn("rejected_data", raw_line).drop("_raw")


def refresh_staging(
    parsed_df: DataFrame,
    warehouse: Warehouse,
    load: Load,
    max_rejects: int | None = MAX_REJECTS,
) -> int:
    """Overwrite the staging table with the accepted rows and return the reject count.

    Rejects are always quarantined. If there are more than ``max_rejects``, raises
    `RejectLimitExceededError` and leaves the table unchanged. Pass None to disable the limit.
    """
    lineage_defaults = {
        "object_key": lit(None).cast("string"),
        "line_no": lit(None).cast("bigint"),
    }
    missing_columns = {
        name: value
        for name, value in lineage_defaults.items()
        if name not in parsed_df.columns
    }
    validation = validate_parsed_rows(
        parsed_df.withColumns(missing_columns), warehouse, load, max_rejects=None
    )
    rejected_rows = validation.tally.totals["rejected_rows"] or 0
    if max_rejects is not None and rejected_rows > max_rejects:
        for line, reason in show_rejects(validation.rejects).collect():
            logger.error("rejected for %s: %r", reason, line)
        raise RejectLimitExceededError(rejected_rows, max_rejects)
    expected_rows = validation.tally.totals["loadable_rows"] or 0
    warehouse.table(GROUP_LOG).replace(
        load.stamp(validation.accepted), load, expected_rows
    )
    return rejected_rows


def find_unknown_events(raw_df: DataFrame) -> DataFrame:
    """Return the event values that cleaning turns into null, with row and spelling counts."""
    spellings_df = (
        raw_df.filter(~col("event").isin(*EVENTS))
        .groupBy("event")
        .agg(count("*").alias("row_count"), F.min("line_no").alias("first_line_no"))
        .withColumn("normalized", normalize("event"))
    )
    return (
        spellings_df.filter(~col("normalized").isin("", *EVENTS))
        .groupBy(truncate_text(col("normalized")).alias("event_value"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("spellings"),
            F.min("first_line_no").alias("first_line_no"),
        )
    )


def scrub_times(raw_df: DataFrame) -> DataFrame:
    """Return each raw timestamp without stray characters, and its parsed value (null if invalid)."""
    scrubbed_df = raw_df.select(
        "line_no", scrub_timestamp(col("datetime")).alias("scrubbed")
    )
    return scrubbed_df.withColumn("parsed", parse_timestamp(strip("scrubbed")))
