"""Tests for versioned tables, KPI result tables and input validation."""

import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from heatledger import schemas
from heatledger.jobs.housekeeping import compact_table, snapshot_table
from heatledger.schemas import (
    BIOMASS,
    FLOAT,
    GAS,
    KPI_EDI,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from heatledger.session import get_checkpoint_dir, new_work_dir
from heatledger.sources.columns import InputError
from heatledger.sources.files import Folder
from heatledger.sources.inputs import (
    TELEMETRY_LAYOUT,
    StoredTelemetry,
    read_validated_params,
    read_table,
    scan_telemetry,
)
from heatledger.sources.kpi_tables import (
    append_kpi_rows,
    open_building_kpi_table,
    replace_building_kpi,
)
from heatledger.sources.tables import Layout, VersionedTable, overwrite_table
from tests.support import (
    METER,
    assert_rows,
    building,
    frame,
    make_reading,
    collect_rows,
    utc,
    write_table,
)

EVENTS_LAYOUT = Layout.by_month(
    build_schema(key=STRING, time=TIMESTAMP, n=LONG), "time"
)
OTHER_PARTITION_ROWS = [("b0", "KPI_20", 3), ("001", "KPI_19", 4), ("b0", "KPI_19 ", 5)]
EXISTING_ROWS = [("b0", "KPI_19", 1), ("b0", "KPI_19", 2), *OTHER_PARTITION_ROWS]


def make_kpi_results_df(spark, rows):
    return frame(
        spark, rows, build_schema(edificio_id=STRING, kpi_id=STRING, v_01=LONG)
    )


def read_kpi_results(spark, target):
    return read_table(spark, target, KPI_EDI).select("edificio_id", "kpi_id", "v_01")


def make_events_df(spark, *rows):
    return frame(
        spark, [(key, utc(day), n) for key, day, n in rows], EVENTS_LAYOUT.schema
    )


@pytest.fixture
def target(spark, tmp_path):
    return append_kpi_rows(
        make_kpi_results_df(spark, EXISTING_ROWS), str(tmp_path / "new" / "kpi_edi")
    ).location


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, target):
    reordered_df = make_kpi_results_df(spark, EXISTING_ROWS[:1]).select(
        "v_01", "kpi_id", "edificio_id"
    )
    table = append_kpi_rows(reordered_df, target)
    assert_rows(read_kpi_results(spark, target), EXISTING_ROWS + EXISTING_ROWS[:1])
    assert table.read().schema == KPI_EDI
    assert table.read().filter("v_03 IS NOT NULL").isEmpty()


@pytest.mark.parametrize("new_rows", [[("b0", "KPI_19", 9)], []])
def test_replace_building_kpi_is_idempotent_and_preserves_other_rows(
    spark, target, new_rows
):
    for _ in range(2):
        replace_building_kpi(
            make_kpi_results_df(spark, new_rows),
            target,
            make_kpi_results_df(spark, EXISTING_ROWS[:1]),
        )
        assert_rows(read_kpi_results(spark, target), new_rows + OTHER_PARTITION_ROWS)


def test_task_failure_during_write_preserves_existing_rows(spark, target):
    failing_df = spark.range(4).selectExpr(
        "'b0' AS edificio_id",
        "'KPI_19' AS kpi_id",
        "if(id < 3, id, raise_error('broken')) AS v_01",
    )
    with pytest.raises(Exception, match="broken"):
        replace_building_kpi(
            failing_df, target, make_kpi_results_df(spark, EXISTING_ROWS[:1])
        )
    assert_rows(read_kpi_results(spark, target), EXISTING_ROWS)


def test_interrupt_before_commit_leaves_table_unchanged(spark, target, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    df = make_kpi_results_df(spark, [("b0", "KPI_19", 9)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "add_text", raise_interrupt)
        append_kpi_rows(df, target, once="month")
    assert_rows(read_kpi_results(spark, target), EXISTING_ROWS)

    for _ in range(2):
        append_kpi_rows(df, target, once="month")
    assert_rows(read_kpi_results(spark, target), [*EXISTING_ROWS, ("b0", "KPI_19", 9)])


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, target):
    stale_table = open_building_kpi_table(spark, target)
    append_kpi_rows(make_kpi_results_df(spark, EXISTING_ROWS[:1]), target)
    with pytest.raises(FileExistsError):
        stale_table.overwrite(make_kpi_results_df(spark, []))
    assert_rows(read_kpi_results(spark, target), EXISTING_ROWS + EXISTING_ROWS[:1])


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), EVENTS_LAYOUT)
    initial_df = make_events_df(
        spark, ("a", "2022-01-31", 1), ("a", "2022-02-01", 2), ("b", "2022-02-01", 3)
    )
    table.append(initial_df)
    before_upsert_df = table.read()
    table.upsert(
        make_events_df(spark, ("a", "2022-02-01", 4), ("a", "2022-03-01", 5)),
        ["key", "time"],
    )

    assert_rows(table.read().select("n"), zip([1, 3, 4, 5]))
    assert_rows(before_upsert_df.select("n"), zip([1, 2, 3]))
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=2022-02-01"
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_aggregates_by_key_and_is_idempotent(spark, tmp_path, broadcast_limit):
    def sum_by_key(df):
        return df.groupBy("key", "time").sum("n").toDF("key", "time", "n")

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = VersionedTable(session, str(tmp_path), EVENTS_LAYOUT)
    table.append(
        make_events_df(session, ("a", "2022-01-01", 1), ("b", "2022-01-01", 2))
    )
    updates_df = make_events_df(
        session, ("a", "2022-01-01", 10), ("a", "2022-02-01", 20)
    )
    for _ in range(2):
        table.merge(updates_df, ["key", "time"], sum_by_key, mark=("load", 1))
    assert_rows(table.read().select("key", "n"), [("a", 11), ("b", 2), ("a", 20)])


def test_compaction_preserves_rows_and_lists_only_superseded_folders(spark, target):
    append_kpi_rows(make_kpi_results_df(spark, EXISTING_ROWS[:1]), target)
    superseded = [row.folder for row in compact_table(spark, target=target).collect()]
    assert [Path(folder).name for folder in superseded] == ["part=KPI_19"] * 2
    assert_rows(read_kpi_results(spark, target), EXISTING_ROWS + EXISTING_ROWS[:1])
    files = read_kpi_results(spark, target).inputFiles()
    assert not any(folder in file for folder in superseded for file in files)


def test_snapshot_exports_current_rows_as_plain_parquet(spark, target, tmp_path):
    replace_building_kpi(
        make_kpi_results_df(spark, []),
        target,
        make_kpi_results_df(spark, EXISTING_ROWS[:1]),
    )
    for _ in range(2):
        snapshot_table(spark, source=target, snapshots=str(tmp_path / "plain"))
    (snapshot,) = (tmp_path / "plain").iterdir()
    assert_rows(
        pq.read_table(snapshot, columns=["edificio_id", "kpi_id", "v_01"]),
        OTHER_PARTITION_ROWS,
    )


def test_reading_one_week_of_telemetry_scans_single_sorted_file(spark, tmp_path):
    rows = [
        make_reading(METER, f"2022-0{month}-{day}")
        for month in "789"
        for day in range(10, 30)
    ]
    overwrite_table(
        frame(spark, rows, schemas.TELEMETRY).repartition(6),
        str(tmp_path),
        TELEMETRY_LAYOUT,
    )
    week_df = StoredTelemetry(spark, str(tmp_path)).covering(
        date(2022, 8, 13), date(2022, 8, 20)
    )
    (file,) = week_df.inputFiles()
    timestamps = pq.read_table(file)["time_index"].to_pylist()
    assert timestamps == [row["time_index"] for row in rows[20:40]]


def test_driver_opens_only_one_file_when_schemas_match(spark, tmp_path, monkeypatch):
    for i in range(6):
        write_table(tmp_path / "a b%41" / f"{i}.parquet", [], schemas.TELEMETRY)
    opened_files = []
    read_schema = Folder.parquet_schema
    monkeypatch.setattr(
        Folder, "parquet_schema", lambda f: opened_files.append(f) or read_schema(f)
    )
    scan_telemetry(spark, str(tmp_path / "a b%41"))
    assert len(opened_files) == 1


def test_reopening_table_restores_latest_version_and_commit_markers(spark, tmp_path):
    for version in range(9):
        table = VersionedTable(spark, str(tmp_path), EVENTS_LAYOUT)
        assert table.version == version
        assert table.has(("batch", 0)) == (version > 0)
        table.append(make_events_df(spark), mark=("batch", version))


def test_opening_table_rejects_unmanaged_files_and_layout_mismatch(
    spark, target, tmp_path
):
    write_table(tmp_path / "plain" / "rows.parquet", [], KPI_EDI)
    with pytest.raises(ValueError, match="holds other files"):
        open_building_kpi_table(spark, str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="another schema"):
        VersionedTable(spark, target, EVENTS_LAYOUT)


def test_schema_validation_reports_all_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    location = write_table(tmp_path / "t.parquet", [], build_schema(key=LONG, n=LONG))
    with pytest.raises(
        InputError, match="key is bigint, not string; column time is missing"
    ):
        read_table(spark, location, EVENTS_LAYOUT.schema)


def test_scan_telemetry_rejects_empty_directory(spark, tmp_path):
    with pytest.raises(InputError, match="no files"):
        scan_telemetry(spark, str(tmp_path))


def test_params_validation_rejects_duplicate_building_ids(spark, tmp_path):
    rows = [building("1"), building("01"), building("01")]
    with pytest.raises(InputError, match="'01'"):
        read_validated_params(
            spark, write_table(tmp_path / "p", rows, schemas.BUILDING_PARAMS)
        )


def test_single_building_source_is_mapped_to_telemetry_schema(spark, tmp_path):
    column_types = {field.name: field.dataType for field in schemas.TELEMETRY[1:]}
    del column_types[GAS], column_types["received_at"]
    row = make_reading(
        METER, "2022-01-01", biomass=7, temp=math.nan, rh=-math.inf, **{"a.b`": 1.5}
    )
    location = write_table(
        tmp_path / "t", [row], build_schema(**column_types, **{"a.b`": FLOAT})
    )

    column_map = {BIOMASS: "a.b`", GAS: BIOMASS, "received_at": "time_index"}
    readings_df = scan_telemetry(spark, location, building="001", column_map=column_map)
    assert readings_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.TELEMETRY
    ]
    event_time = datetime(2022, 1, 1)
    assert collect_rows(readings_df) == [
        ("001", METER, event_time, 1.5, 7, None, None, None, event_time)
    ]


def test_building_id_partition_values_preserve_leading_zeros(spark, tmp_path):
    df = frame(spark, [make_reading(METER, "2022-01-01", "007")], schemas.TELEMETRY)
    df.write.partitionBy("edificio_id").parquet(str(tmp_path / "t"))
    assert_rows(scan_telemetry(spark, str(tmp_path / "t")), collect_rows(df))


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
