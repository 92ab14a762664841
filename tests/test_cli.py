import json
import re
from datetime import date

import pytest

from rostervault.cli.main import main, parse_arguments
from rostervault.model import AUTH_HISTORY, GROUP_LOG, LOG_COLUMNS
from rostervault.plans.membership.state import CURRENT_MEMBERSHIP
from rostervault.sources.scratch import get_shared_folder
from rostervault.sources.tables import read_table
from tests.datasets import (
    EXAMPLE_CSV,
    make_link_row,
    make_example_tables,
    write_dataset,
    write_folder,
)
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("spark")


def run(*args, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*args, *flags])


def test_individual_commands_run_pipeline_end_to_end(
    spark, example_data, tmp_path, capsys
):
    bucket = write_folder(tmp_path / "bucket", {"log.csv": EXAMPLE_CSV.encode()})
    landing, staging, vault = (
        tmp_path / name for name in ("landing", "staging", "vault")
    )
    manifest = f"{example_data}/file_manifest.parquet"
    assert run("init", data=example_data, warehouse=vault) == 0
    assert (
        run("fetch", manifest=manifest, source=bucket, landing=landing, staging=staging)
        == 0
    )
    assert run("stage", source=landing, staging=staging) == 0
    for _ in range(2):
        assert run("load-vault", staging=staging, vault=vault, load_name="week 1") == 0
    assert run("compact", "s_auth_history", warehouse=vault) == 0
    assert read_table(spark, vault, AUTH_HISTORY).count() == 7
    capsys.readouterr()
    assert run("query", "group_conversion", data=vault) == 0
    assert "33.33" in capsys.readouterr().out


def test_run_command_builds_report_from_json_manifest(
    spark, example_data, tmp_path, capsys
):
    manifest_json = json.dumps([{"object_key": "log.csv", "filename": "log.csv"}])
    source_files = {
        "log.csv": EXAMPLE_CSV.replace(",", ";").encode(),
        "list.json": manifest_json.encode(),
    }
    bucket = write_folder(tmp_path / "bucket", source_files)
    vault = tmp_path / "vault"
    scratch_before = get_shared_folder(spark).names()
    assert run("init", data=example_data, warehouse=vault) == 0
    source_options = {
        "manifest": f"{bucket}/list.json",
        "source": bucket,
        "delimiters": ";",
    }
    assert (
        run("run", **source_options, staging=vault, vault=vault, load_source="partner")
        == 0
    )
    assert "33.33" in capsys.readouterr().out
    assert to_multiset(read_table(spark, vault, AUTH_HISTORY), "load_src") == {
        ("partner",): 7
    }
    assert (
        run("check", vault=vault) == run("recover", source=bucket, staging=vault) == 0
    )
    assert get_shared_folder(spark).names() == scratch_before


def test_strict_mode_stages_nothing_when_file_is_missing(
    spark, example_data, tmp_path, caplog
):
    bucket = write_folder(tmp_path / "bucket", {"log.csv": EXAMPLE_CSV.encode()})
    staging = tmp_path / "staging"
    landing = tmp_path / "landing"
    source_options = {
        "manifest": f"{example_data}/file_manifest.parquet",
        "source": bucket,
    }
    assert run("run", "--strict", **source_options, staging=staging, vault=staging) == 1
    assert run("stage", "--strict", **source_options, staging=staging) == 1
    assert "lost.csv (missing)" in caplog.text and not (staging / "group_log").exists()
    assert (
        run("repair-landing", **source_options, landing=landing, staging=staging) == 0
    )
    assert run("stage", "--strict", source=landing, staging=staging) == 0
    assert read_table(spark, staging, GROUP_LOG).count() == 10


def test_maintenance_commands(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", **make_example_tables(), erasure_requests=[(2,)]
    )
    clean, rekeyed, buckets = (
        tmp_path / name for name in ("clean", "rekeyed", "buckets")
    )
    assert run("erase", data=data_dir, output=data_dir) == 1
    assert (
        run("erase", data=data_dir, output=clean)
        == run("rekey", vault=clean, output=rekeyed)
        == 0
    )
    assert run("roll-back", vault=clean, load_date="2024-01-31") == 0
    assert (
        run(
            "load-segmented",
            staging=clean,
            vault=clean,
            output=buckets,
            namespace="loaded",
        )
        == 0
    )
    assert spark.table("loaded.s_auth_history").count() == 3


def test_commands_build_derived_vault_tables(spark, example_data, tmp_path):
    vault = tmp_path / "vault"
    output_dir = tmp_path / "copies"
    path_options = {"staging": example_data, "vault": vault}
    assert run("init", data=example_data, warehouse=vault) == 0
    assert (
        run("load-vault", "--idempotent", **path_options)
        == run("merge-membership", **path_options)
        == 0
    )
    assert read_table(spark, vault, CURRENT_MEMBERSHIP).count() == 4
    namespaces = {"staging_namespace": "landed", "vault_namespace": "modelled"}
    assert run("create-tables", **path_options, **namespaces, output=output_dir) == 0
    assert (
        run("cluster", vault=vault, namespace="bucketed", output=output_dir, segments=2)
        == 0
    )
    table_names = (
        "landed.group_log",
        "modelled.s_auth_history",
        "bucketed.s_auth_history",
    )
    assert [spark.table(name).count() for name in table_names] == [10, 6, 6]


def test_check_fails_on_foreign_key_violation(messy_data, caplog):
    assert run("check", vault=messy_data) == 1
    assert "l_user_group_activity breaks foreign_key (hk_user_id)" in caplog.text


def test_check_collisions_aborts_load_on_hash_key_collision(tmp_path, caplog):
    colliding_row = (make_link_row(1, 10)[0], *make_link_row(5, 30)[1:])
    data_dir = write_dataset(
        tmp_path, **make_example_tables(), l_user_group_activity=[colliding_row]
    )
    assert (
        run("load-vault", "--check-collisions", staging=data_dir, vault=data_dir) == 1
    )
    assert (
        "1 new pairs" in caplog.text
        and not (tmp_path / "l_user_group_activity").exists()
    )


def test_query_settings_are_parsed_and_validated(spark, example_data, tmp_path):
    report_path = str(tmp_path / "report")
    assert (
        run(
            "query",
            "group_conversion",
            data=example_data,
            output=report_path,
            set="size=2",
        )
        == 0
    )
    assert spark.read.parquet(report_path).count() == 2
    base_args = ["query", "point_in_time_table", "--data=.", "--set"]
    parsed = parse_arguments([*base_args, "dates=2025-01-01,2025-07-01"])
    assert parsed.settings == {"dates": (date(2025, 1, 1), date(2025, 7, 1))}
    for invalid_setting in ("dates=soon", "size=2"):
        with pytest.raises(SystemExit):
            parse_arguments([*base_args, invalid_setting])


def test_export_and_bulk_load_round_trip(spark, example_data, tmp_path):
    assert run("export", staging=example_data, output=tmp_path / "csv") == 0
    assert (
        run(
            "bulk-load",
            source=tmp_path / "csv" / "current",
            staging=tmp_path / "staging",
        )
        == 0
    )
    original, loaded = (
        read_table(spark, f, GROUP_LOG) for f in (example_data, tmp_path / "staging")
    )
    assert to_multiset(loaded, *LOG_COLUMNS) == to_multiset(original, *LOG_COLUMNS)


def test_failures_log_error_and_return_nonzero_exit_code(tmp_path, caplog):
    source = write_folder(tmp_path / "csv", {"log.csv": b"not a log line\n"})
    assert (
        run("bulk-load", source=source, staging=tmp_path / "staging", max_rejects=0)
        == 1
    )
    assert run("report", vault=tmp_path / "nowhere") == 1
    (tmp_path / "empty").mkdir()
    assert run("stage", source=tmp_path / "empty", staging=tmp_path / "staging") == 1
    assert "the limit is 0" in caplog.text and "holds no table" in caplog.text
