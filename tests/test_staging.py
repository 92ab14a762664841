import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from rostervault.errors import (
    InvalidDeliveryError,
    RowCountMismatchError,
    RejectLimitExceededError,
)
from rostervault.lineage import Load
from rostervault.model import GROUP_LOG, LOG_COLUMNS, LOG_FILES, REJECTS
from rostervault.operators.parsing import CsvFormat
from rostervault.plans.quality.profile import report_staging
from rostervault.plans.quality.queries import null_audit, sample_staged_rows
from rostervault.plans.staging import sql
from rostervault.plans.staging.bulk import bulk_load, export_log, read_bulk_files
from rostervault.plans.staging.file_load import (
    parse_files,
    reconcile_row_counts,
    stage_files,
)
from rostervault.plans.staging.gate import DELIVERY_FILES, stage_complete_delivery
from rostervault.plans.staging.queries import (
    gate_delivery,
    reconcile_file_loads,
    recover_rejected_lines,
    sample_rejects,
)
from rostervault.session import scoped_settings
from rostervault.sources.files import PackedFiles, read_log_files
from rostervault.sources.tables import read_table
from rostervault.sources.writers import export_csv
from tests.datasets import (
    HEADER,
    LOADED_AT,
    make_example_tables,
    write_dataset,
    write_folder,
)
from tests.support import SimulatedCrash, to_multiset, make_df, fetch_sql_rows

RAW_DDL = ", ".join(f"{name} string" for name in LOG_COLUMNS)


def pack_single_file(spark, text):
    return PackedFiles(
        make_df(spark, [("other.csv", LOADED_AT, text.encode())], LOG_FILES.ddl)
    )


def test_stages_example_data_with_lineage(spark, example_data, warehouse):
    result = stage_files(
        read_log_files(spark, example_data), warehouse, Load(time=LOADED_AT)
    )
    assert to_multiset(warehouse.read(GROUP_LOG)) == to_multiset(
        read_table(spark, example_data, GROUP_LOG)
    )
    assert to_multiset(result.rejects) == to_multiset(
        [
            (
                "log.csv",
                12,
                ",1,,add,2021-01-09 10:00:00",
                "missing_key",
                "20210201_000000",
            ),
            ("log.csv", 13, "20,3,,add,not-a-date", "bad_timestamp", "20210201_000000"),
        ]
    )
    partition_dirs = {path.name for path in Path(warehouse.root).rglob("*=*")}
    assert {"event_date=2021-01-03", "batch_id=20210201_000000"} <= partition_dirs


def test_skips_first_line_unless_header_is_none(spark):
    files = pack_single_file(spark, "1,2,,add,\n3,4,,add,\n")
    assert to_multiset(parse_files(files), "group_id") == to_multiset([(3,)])
    assert to_multiset(
        parse_files(files, CsvFormat(header="none")), "group_id"
    ) == to_multiset([(1,), (3,)])


def test_parses_custom_csv_format_by_header_names(spark):
    text = "USER_ID;note;group_id;user_id_from;event;datetime\n"
    text += '2;"a;b";1;-;add;10.03.2024 02:30\n4;;3;2;leave;[2024-01-02 03:04:05]\n6;;5;NA;add;\n'
    csv_format = CsvFormat(
        "names", ",;", ["", "-"], True, ["dd.MM.yyyy HH:mm"], scrub_times=True
    )
    assert to_multiset(
        parse_files(pack_single_file(spark, text), csv_format),
        *LOG_COLUMNS,
        "rejected_reason",
    ) == to_multiset(
        [
            (1, 2, None, "add", datetime(2024, 3, 10, 2, 30), None),
            (3, 4, 2, "leave", datetime(2024, 1, 2, 3, 4, 5), None),
            (5, 6, None, "add", None, "bad_integer"),
        ]
    )


def test_recovers_only_lines_with_nonstandard_formatting(spark, tmp_path):
    # The malformed lines are synthetic.
    rng = random.Random(5)
    event_time = datetime(2024, 7, 1, 10)
    unrecoverable_lines = [
        "1;2;;add",
        "1;x;;add;",
        "1;2,;add;",
        '1;2;;"add;',
        "1,2,,add,soon",
        ";2;;add;",
    ]
    lines = [HEADER, f"1,2,,add,{event_time}", "", *unrecoverable_lines]
    expected = []
    for user_id in [*range(20), 19, 2**53 + 1]:
        row = (
            1,
            user_id,
            rng.choice([None, -3]),
            rng.choice([None, "leave"]),
            event_time,
        )
        delimiter = rng.choice(",;\t|")
        raw_timestamp = (
            f"at [{event_time}]"
            if delimiter == ","
            else rng.choice([str(event_time), f'"{event_time.isoformat()}"'])
        )
        lines.append(
            delimiter.join(
                [*("" if v is None else str(v) for v in row[:4]), raw_timestamp]
            )
        )
        reason = "bad_timestamp" if delimiter == "," else "field_count"
        expected.append(("a.csv", len(lines), *row, reason))
    data_dir = write_dataset(
        tmp_path, log_files=[("a.csv", LOADED_AT, "\n".join(lines).encode())]
    )
    assert to_multiset(recover_rejected_lines(spark, data_dir)) == to_multiset(expected)


def test_recovery_does_not_alter_timestamps_or_swap_ids(spark, tmp_path):
    # The malformed lines are synthetic.
    times = [
        "03:00:00 PM",
        "10:00:00.5+03",
        "10:00:00-03:00",
        "10:00:00 MSK",
        "10:00:00,5",
    ]
    lines = [HEADER, *(f'1,2,,add,"2024-07-01 {time}"' for time in times)]
    files = {
        "times.csv": "\n".join([*lines, "1,2,,add,p.m. 2024-07-01 03:00:00"]),
        "swapped.csv": "user_id;group_id;user_id_from;event;datetime\r\n7;1;;add;\r\n",
    }
    data_dir = write_dataset(
        tmp_path, log_files=[(k, LOADED_AT, v.encode()) for k, v in files.items()]
    )
    assert to_multiset(
        recover_rejected_lines(spark, data_dir), "group_id", "user_id"
    ) == to_multiset([(1, 7)])


def test_gate_rejects_entire_delivery_and_reports_reasons(spark, warehouse, caplog):
    # The invalid files are synthetic.
    delivered_files = {
        "good.csv": "\n1,2,,add,\nbad",
        "empty.csv": "",
        "broken.csv": "\n3,4,,add,\n" + "x\n" * 7,
    }
    source = PackedFiles(
        make_df(
            spark,
            [(k, LOADED_AT, v.encode()) for k, v in delivered_files.items()],
            LOG_FILES.ddl,
        )
    )
    manifest_df = make_df(
        spark,
        [(key,) for key in [*delivered_files, "good.csv", "lost.csv"]],
        "object_key string",
    )
    stage_files(pack_single_file(spark, f"{HEADER}\n7,7,,add,\n"), warehouse, Load())
    invalid_files_pattern = (
        r"3 files .* broken.csv \(refused\), empty.csv \(empty\), lost.csv \(missing\)"
    )
    for input_manifest_df, message in (
        (manifest_df.limit(0), "lists no file"),
        (manifest_df, invalid_files_pattern),
    ):
        with pytest.raises(InvalidDeliveryError, match=message):
            stage_complete_delivery(
                input_manifest_df, source, warehouse, Load(), max_rejects=1
            )
    assert to_multiset(warehouse.read(GROUP_LOG), "group_id") == to_multiset([(7,)])
    assert warehouse.read(REJECTS).count() == 8
    assert sorted(warehouse.read(DELIVERY_FILES).collect()) == [
        ("broken.csv", "refused", 7, ["x"] * 5, ["field_count"] * 5),
        ("empty.csv", "empty", 0, [], []),
        ("good.csv", "passed", 1, [], []),
        ("lost.csv", "missing", 0, [], []),
    ]
    assert "broken.csv has 7 rejects, such as field_count: 'x'" in caplog.text


def test_gate_can_stage_only_valid_files(spark, tmp_path):
    tables = make_example_tables()
    data_dir = write_dataset(
        tmp_path, **tables | {"group_log": tables["group_log"][:3]}
    )
    assert sorted(gate_delivery(spark, data_dir).collect()) == [
        ("log.csv", "passed", 2, [], [], True, 3, 10),
        ("lost.csv", "missing", 0, [], [], True, 3, 10),
    ]


def test_refuses_file_only_when_reject_limit_is_exceeded(spark, tmp_path):
    # The lines with the wrong delimiter are synthetic.
    files = [
        (
            f"{reject_count}.csv",
            LOADED_AT,
            (f"{HEADER}\n1,2,,add,\n" + "1;2;;add;\n" * reject_count).encode(),
        )
        for reject_count in (10_000, 10_001)
    ]
    report_df = reconcile_file_loads(spark, write_dataset(tmp_path, log_files=files))
    assert sorted(report_df.collect()) == [
        ("10000.csv", 10_001, 1, 10_000, 0, "loaded"),
        ("10001.csv", 10_002, 0, 10_001, 1, "refused"),
    ]


def test_failed_load_preserves_table_and_retry_adds_no_duplicates(
    spark, example_data, warehouse, stop_once
):
    stage_files(
        pack_single_file(spark, f"{HEADER}\n7,7,,add,\nbad\n"),
        warehouse,
        Load("earlier"),
    )
    files = read_log_files(spark, example_data)
    stop_once("group_log")
    with pytest.raises(SimulatedCrash):
        stage_files(files, warehouse, Load("retried"))
    assert to_multiset(warehouse.read(GROUP_LOG), "group_id") == to_multiset([(7,)])

    result = stage_files(files, warehouse, Load("retried"))
    assert warehouse.read(GROUP_LOG).count() == 10
    assert to_multiset(warehouse.read(REJECTS), "object_key") == {
        ("other.csv",): 1,
        ("log.csv",): 2,
    }
    with pytest.raises(RowCountMismatchError, match="log.csv"):
        reconcile_row_counts(
            files, replace(result, staged=result.staged.filter("group_id <> 77"))
        )


def test_export_round_trips_through_bulk_load(spark, example_data, warehouse, tmp_path):
    log_df = read_table(spark, example_data, GROUP_LOG)
    loaded_df = bulk_load(
        export_log(log_df, tmp_path / "export"), warehouse, Load(time=LOADED_AT)
    )
    assert to_multiset(loaded_df) == to_multiset(log_df)


@pytest.mark.parametrize("multiline", [False, True])
def test_bulk_csv_round_trip_preserves_special_characters(
    spark, warehouse, tmp_path, multiline
):
    rng, alphabet = random.Random(3), ' ,"\\#aя\t' + "\r\n" * multiline
    events = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)]
    raw_df = make_df(
        spark, [("1", str(n), None, event) for n, event in enumerate(events)], RAW_DDL
    )
    loaded_df = bulk_load(
        export_csv(raw_df, tmp_path / "csv", multiline), warehouse, Load(), 0
    )
    assert to_multiset(loaded_df, "user_id", "event") == to_multiset(enumerate(events))


def test_multiline_row_keeps_other_rows_splittable(spark, tmp_path):
    raw_df = make_df(
        spark, [("1", "2", None, "a\nb")] + [("1", "3", None, "add")] * 9_000, RAW_DDL
    )
    folder = export_csv(raw_df.coalesce(1), tmp_path, line_breaks=True)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        parsed_df = read_bulk_files(spark, folder)
        assert parsed_df.rdd.getNumPartitions() > 5
        assert to_multiset(parsed_df, "event") == {("a\nb",): 1, ("add",): 9_000}


def test_reports_all_event_values_and_duplicate_rejects(warehouse, tmp_path):
    events = [f"odd {number}" for number in range(13)] + ["add", "create", "leave"]
    text = "".join(f"1,2,,{event},\nbad\n" for event in events)
    loaded_df = bulk_load(
        write_folder(tmp_path / "csv", {"a.csv": text.encode()}), warehouse, Load()
    )
    profile_df = report_staging(loaded_df, warehouse, Load())
    assert to_multiset(profile_df, "event", "total_events") == to_multiset(
        [(None, 16), *((e, 1) for e in events)]
    )
    assert to_multiset(warehouse.read(REJECTS), "rejected_data") == {("bad",): 16}


def test_bulk_load_validates_strictly_and_saves_rejects_on_failure(warehouse, tmp_path):
    # The malformed lines are synthetic.
    reasons_by_line = {
        "1,2,,add": "field_count",
        "1,2,,add,,extra": "field_count",
        "1,2.0,,add,": "bad_integer",
        " 1,2,NA,add,": "bad_integer",
        "1,,,add,": "missing_key",
        "1,2,,add,2024-01-01": "bad_timestamp",
        "1,2,,elevenchars,": "too_long",
    }
    text = "\n".join(["1,2,, ADD ,", *reasons_by_line])
    folder = write_folder(tmp_path / "csv", {"log.csv": text.encode()})
    with pytest.raises(RejectLimitExceededError):
        bulk_load(folder, warehouse, Load(), max_rejects=len(reasons_by_line) - 1)
    assert not warehouse.table(GROUP_LOG).exists()
    assert to_multiset(
        warehouse.read(REJECTS), "rejected_data", "rejected_reason"
    ) == to_multiset(reasons_by_line.items())
    assert to_multiset(
        bulk_load(folder, warehouse, Load(), len(reasons_by_line)), "event"
    ) == to_multiset([(" ADD ",)])


def test_samples_return_five_rows_from_source(spark, messy_data):
    rejects = to_multiset(
        (line[:200], reason)
        for _, _, line, reason in fetch_sql_rows(sql.REJECTED_LINES, messy_data)
    )
    staged = to_multiset(read_table(spark, messy_data, GROUP_LOG))
    for query, population in ((sample_rejects, rejects), (sample_staged_rows, staged)):
        sample = to_multiset(query(spark, messy_data))
        assert sample.total() == 5 and sample <= population


def test_null_audit_logs_warning(spark, example_data, caplog):
    assert null_audit(spark, example_data).first() == (0, 0, 1, 1, True)
    assert "null_event" in caplog.text
