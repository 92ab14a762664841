"""Load delivered CSV files into the staging table."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from rostervault.errors import RowCountMismatchError
from rostervault.functions.numbers import sum_if
from rostervault.functions.text import truncate_text
from rostervault.lineage import Load
from rostervault.model import LOG_COLUMNS, LOG_FIELDS, REJECTS, TRACED_GROUP_LOG
from rostervault.operators import parsing
from rostervault.operators.frames import union_by_name, top_per_key
from rostervault.operators.parsing import (
    LENIENT_FORMAT,
    REASON,
    DEFAULT_FORMAT,
    CsvFormat,
)
from rostervault.operators.skew import broadcast_if_small, count_copies, repeat_rows
from rostervault.session import run_concurrently
from rostervault.sources.files import DeliveredFiles
from rostervault.sources.scratch import MaterializedFrame, held, store
from rostervault.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A file with more rejected lines than this is refused as corrupt, and none of its rows are loaded.
MAX_REJECTS = 10_000
# Limits on the rejects per file and the failed files shown in messages. Tables store all of them.
REJECT_SAMPLE_SIZE = 5
MAX_REPORTED_FILES = 50
LOG_COLUMNS_WITH_SOURCE = ["object_key", "line_no", *LOG_COLUMNS]


@dataclass(frozen=True)
class ValidationResult:
    """Parsed input after its rejects are quarantined and before any rows are staged.

    ``tally`` holds ``accepted_rows``, ``rejected_rows`` and a ``refused`` flag for each file.
    """

    accepted: DataFrame
    rejects: DataFrame
    tally: MaterializedFrame

    def refused_files(self) -> DataFrame:
        """Return the keys and reject counts of refused files, broadcast if small enough."""
        file_count = self.tally.totals["refused_files"]
        max_key_bytes = self.tally.totals["longest_key"]
        refused_df = self.tally.rows.filter("refused").select(
            "object_key", "rejected_rows"
        )
        return broadcast_if_small(
            refused_df, file_count, file_count * (max_key_bytes or 0)
        )

    def refusals(self) -> DataFrame:
        """Return each refused file with ``rejected_rows`` and its first rejects as ``samples``."""
        file_rejects_df = self.rejects.join(self.refused_files(), "object_key")
        first_rejects_df = top_per_key(
            file_rejects_df, ["object_key"], ["line_no"], REJECT_SAMPLE_SIZE
        )
        samples = sort_array(
            collect_list(struct("rank", _truncate_rejected_data(), REASON))
        )
        return first_rejects_df.groupBy("object_key", "rejected_rows").agg(
            samples.alias("samples")
        )


@dataclass(frozen=True)
class FileLoadResult:
    """The rows written by a file load. ``tally`` has one row per file that contained data."""

    staged: DataFrame
    rejects: DataFrame
    tally: MaterializedFrame


def filter_data_lines(
    lines_df: DataFrame, csv: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the data lines. If a header is expected, line 1 is dropped even if it holds data."""
    return lines_df if csv.header == "none" else lines_df.filter(col("line_no") > 1)


def parse_files(
    files: DeliveredFiles, csv: CsvFormat = DEFAULT_FORMAT, spread: bool = True
) -> DataFrame:
    """Parse each data line into a typed row. Rejected rows include a reason and their raw text."""
    read_header = None
    parse = parsing.parse_by_position
    if csv.header == "names":
        read_header = partial(parsing.header_layout, fields=LOG_FIELDS, csv=csv)
        parse = parsing.parse_by_header
    parsed_df = parse(
        filter_data_lines(files.lines(read_header, spread), csv), LOG_FIELDS, csv
    )
    raw_text = when(col(REASON).isNotNull(), col("line"))
    return parsed_df.select(
        *LOG_COLUMNS_WITH_SOURCE, raw_text.alias("rejected_data"), REASON
    )


def read_by_header(files: DeliveredFiles) -> DataFrame:
    """Return the valid rows of files whose header contains all log fields, in any order."""
    accepted_df, _ = parsing.split_rejects(
        parse_files(files, CsvFormat(header="names"))
    )
    return accepted_df.select(LOG_COLUMNS_WITH_SOURCE)


def recover_rejects(
    rejects_df: DataFrame, files: DeliveredFiles, csv: CsvFormat = LENIENT_FORMAT
) -> DataFrame:
    """Return quarantined lines that parse under lenient rules, with their original reject reason.

    By default this recovers lines with a different delimiter or stray characters around the
    timestamp. If a file's header names the log fields, it determines the column order. Lines whose
    file is not in ``files`` stay rejected, because their column order is unknown.
    """
    named_layout = parsing.header_layout(get("head", 0), LOG_FIELDS, csv)
    header = coalesce(named_layout, parsing.positional_layout(LOG_FIELDS)).alias(
        "header"
    )
    headers = store(
        files.only(rejects_df).describe().select("object_key", header), "headers"
    )
    lines_df = rejects_df.withColumnsRenamed(
        {"rejected_data": "line", REASON: "rejected_for"}
    )
    parsed_df = parsing.parse_by_header(
        lines_df.join(headers.lookup(), "object_key"), LOG_FIELDS, csv
    )
    recovered_df, _ = parsing.split_rejects(parsed_df)
    return recovered_df.select(*LOG_COLUMNS_WITH_SOURCE, "rejected_for")


def show_rejects(rejects_df: DataFrame, limit: int = REJECT_SAMPLE_SIZE) -> DataFrame:
    """Return a sample of rejects, truncated for display."""
    return rejects_df.select(_truncate_rejected_data(), REASON).limit(limit)


def quarantine_rejects(
    parsed_df: DataFrame, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Append this load's rejected rows to the reject table and return them."""
    _, rejects_df = parsing.split_rejects(parsed_df)
    table = warehouse.table(REJECTS)
    table.append(rejects_df.withColumn("batch_id", lit(load.batch_id)), load)
    return table.read_load(load)


def stage_files(
    files: DeliveredFiles,
    warehouse: Warehouse,
    load: Load,
    max_rejects: int = MAX_REJECTS,
    csv: CsvFormat = DEFAULT_FORMAT,
) -> FileLoadResult:
    """Quarantine invalid lines and overwrite the staging table with the valid ones."""
    validation = validate_parsed_rows(
        parse_files(files, csv), warehouse, load, max_rejects
    )
    return stage_validated_rows(validation, warehouse, load)


def validate_parsed_rows(
    parsed_df: DataFrame,
    warehouse: Warehouse,
    load: Load,
    max_rejects: int | None = MAX_REJECTS,
) -> ValidationResult:
    """Quarantine rejected rows, count rows per file, and log files that exceed the reject limit.

    The input is scanned once and not persisted: each file's accepted rows are reduced to a count.
    """
    is_reject = col(REASON).isNotNull()
    line_no = when(is_reject, col("line_no")).alias("line_no")
    outcomes_df = count_copies(
        parsed_df.select("object_key", line_no, "rejected_data", REASON)
    )
    with held(
        outcomes_df, "outcomes", copies=F.max(when(is_reject, col("copies")))
    ) as outcomes:
        rejected_df = repeat_rows(
            outcomes.rows.filter(is_reject), outcomes.totals["copies"] or 0
        )
        quarantined_df, file_counts = run_concurrently(
            warehouse.spark,
            lambda: quarantine_rejects(rejected_df, warehouse, load),
            lambda: _count_rows_by_file(outcomes, max_rejects),
        )
    validation = ValidationResult(
        parsing.split_rejects(parsed_df)[0], quarantined_df, file_counts
    )
    if refused_count := file_counts.totals["refused_files"]:
        logger.error(
            "%d files have over %d rejects; not loaded", refused_count, max_rejects
        )
        for key, count, samples in (
            validation.refusals().orderBy("object_key").take(MAX_REPORTED_FILES)
        ):
            sample_text = "; ".join(
                f"{reason}: {line!r}" for _, line, reason in samples
            )
            logger.error("%s has %d rejects, such as %s", key, count, sample_text)
    return validation


def stage_validated_rows(
    validation: ValidationResult, warehouse: Warehouse, load: Load, append: bool = False
) -> FileLoadResult:
    """Overwrite the staging table with the accepted rows, excluding refused files.

    The write is committed only if the written row count matches the accepted count. Until then,
    and after any failure, the table is unchanged. Set ``append`` to append instead of overwriting.
    """
    accepted_df = validation.accepted
    totals = validation.tally.totals
    if totals["refused_files"]:
        accepted_df = accepted_df.join(
            validation.refused_files(), "object_key", "left_anti"
        )
    table = warehouse.table(TRACED_GROUP_LOG)
    write = table.append if append else table.replace
    write(load.stamp(accepted_df), load, expected_rows=totals["loadable_rows"] or 0)
    return FileLoadResult(table.read_load(load), validation.rejects, validation.tally)


def reconcile_row_counts(
    files: DeliveredFiles, result: FileLoadResult, csv: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return per-file counts verifying that every data line was loaded, rejected or withheld.

    Lines are recounted from the source files, and rows from the written tables. Raises
    `RowCountMismatchError` if the counts do not match.
    """
    one = lit(1)
    count_columns = ["source_rows", "loaded_rows", "rejected_rows", "withheld_rows"]
    source_lines_df = filter_data_lines(files.lines(spread=False), csv)
    refused_df = result.tally.rows.filter("refused")
    combined_df = union_by_name(
        [
            files.names(),
            source_lines_df.select("object_key", one.alias("source_rows")),
            result.staged.select("object_key", one.alias("loaded_rows")),
            result.rejects.select("object_key", one.alias("rejected_rows")),
            refused_df.select(
                "object_key", "refused", col("accepted_rows").alias("withheld_rows")
            ),
        ]
    )
    totals_df = combined_df.groupBy("object_key").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        F.max("refused").alias("refused"),
    )
    source, loaded, rejected, withheld = map(col, count_columns)
    status = (
        when(source == 0, "no_data").when(col("refused"), "refused").otherwise("loaded")
    )
    is_mismatch = source != loaded + rejected + withheld
    report = store(
        totals_df.select("object_key", *count_columns, status.alias("status")),
        "reconciliation",
        unbalanced=count_if(is_mismatch),
        example=F.min(when(is_mismatch, col("object_key"))),
    )
    if mismatch_count := report.totals["unbalanced"]:
        raise RowCountMismatchError(
            f"{mismatch_count} files do not add up, such as {report.totals['example']}"
        )
    return report.rows


def _count_rows_by_file(
    outcomes: MaterializedFrame, max_rejects: int | None
) -> MaterializedFrame:
    is_reject = col(REASON).isNotNull()
    counts_df = outcomes.rows.groupBy("object_key").agg(
        sum_if(~is_reject, "copies").alias("accepted_rows"),
        sum_if(is_reject, "copies").alias("rejected_rows"),
    )
    is_refused = (
        lit(False) if max_rejects is None else col("rejected_rows") > max_rejects
    )
    return store(
        counts_df.withColumn("refused", is_refused),
        "tally",
        refused_files=count_if("refused"),
        longest_key=F.max(octet_length("object_key")),
        loadable_rows=sum_if(~col("refused"), "accepted_rows"),
        rejected_rows=F.sum("rejected_rows"),
    )


def _truncate_rejected_data() -> Column:
    return truncate_text(col("rejected_data"), ellipsis="").alias("rejected_data")
