"""Publish the recurring group reports to the warehouse that holds the vault."""

from pyspark.sql import DataFrame

from rostervault.lineage import Load
from rostervault.model import AUTH_HISTORY
from rostervault.plans.reports import conversion
from rostervault.plans.reports.conversion import GroupActivity
from rostervault.session import map_concurrently
from rostervault.sources.warehouse import Warehouse

CONVERSION_REPORT = "report_group_conversion"


def publish_conversion(vault: Warehouse, load: Load) -> DataFrame:
    """Publish and return the oldest groups' conversion report, including satellite row counts."""
    report = _build_conversion_report(
        vault, GroupActivity.read(vault.spark, vault.root)
    )
    return conversion.top_by_measure(
        vault.publish(CONVERSION_REPORT, report, load), "group_conversion"
    )


def publish_reports(vault: Warehouse, load: Load) -> DataFrame:
    """Publish the conversion, top-writers and oldest-groups reports; return the conversion report."""
    activity = GroupActivity.read(vault.spark, vault.root)
    reports = {
        CONVERSION_REPORT: _build_conversion_report(vault, activity),
        "report_top_groups": conversion.top_by_writers(activity.writers()),
        "report_oldest_groups": conversion.oldest_group_members(
            activity.groups, activity.link
        ),
    }
    published = map_concurrently(
        vault.spark, lambda item: vault.publish(*item, load), reports.items()
    )
    return conversion.top_by_measure(published[0], "group_conversion")


def _build_conversion_report(vault: Warehouse, activity: GroupActivity) -> DataFrame:
    report = conversion.oldest_group_conversion(activity)
    return conversion.with_history_rows(report, activity, vault.read(AUTH_HISTORY))
