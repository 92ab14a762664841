"""End-to-end pipeline from delivered files to the conversion report."""

from pyspark.sql import DataFrame

from rostervault.lineage import Load
from rostervault.model import GROUP_LOG
from rostervault.operators.parsing import DEFAULT_FORMAT, CsvFormat
from rostervault.plans.landing.fetch import PREVIEW_LINES, verify_delivery
from rostervault.plans.quality.profile import report_staging
from rostervault.plans.reports.publishing import publish_conversion
from rostervault.plans.staging.file_load import MAX_REJECTS, stage_files
from rostervault.plans.staging.gate import stage_complete_delivery
from rostervault.plans.vault.increments import Hubs
from rostervault.plans.vault.loads import load_history, load_link
from rostervault.sources.files import DeliveredFiles
from rostervault.sources.scratch import store
from rostervault.sources.warehouse import Warehouse


def run_conversion_pipeline(
    manifest_df: DataFrame,
    source: DeliveredFiles,
    staging: Warehouse,
    vault: Warehouse,
    load: Load,
    max_rejects: int = MAX_REJECTS,
    csv: CsvFormat = DEFAULT_FORMAT,
    strict: bool = False,
) -> DataFrame:
    """Verify and stage the manifest's files, load the vault and publish the conversion report.

    Files are read in place. Missing, empty and refused files are reported and skipped or, if
    ``strict`` is set, fail the job before staging is modified. If interrupted at any stage, rerun
    with the same load name to resume.
    """
    if not staging.table(GROUP_LOG).has(load):
        manifest_files = source.only(manifest_df)
        file_metadata = store(manifest_files.describe(PREVIEW_LINES), "descriptions")
        verify_delivery(manifest_df, file_metadata.rows, staging, load)
        if strict:
            result = stage_complete_delivery(
                manifest_df, source, staging, load, max_rejects, csv
            )
        else:
            result = stage_files(manifest_files, staging, load, max_rejects, csv)
        report_staging(result.staged, staging, load)
    log_df = staging.table(GROUP_LOG).read_load(load)
    hubs = Hubs.read(vault.spark, vault.root)
    load_link(log_df, hubs, vault, load)
    load_history(log_df, hubs, vault, load)
    return publish_conversion(vault, load)
