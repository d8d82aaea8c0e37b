"""Tests for batch job input validation, failure handling and reruns."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heatledger import schemas
from heatledger.jobs import indicators, on_request, result_tables, settings, telemetry
from heatledger.operators.audits import union_result_tables
from heatledger.plans import intake_sql, publishing_sql
from heatledger.plans.folder import AS_OF, WEEK_END, DataFolder
from heatledger.sources.columns import InputError
from heatledger.sources.tables import VersionedTable
from tests.support import (
    METER,
    SENSOR,
    assert_rows,
    assert_same_table,
    building,
    make_reading,
    collect_rows,
    run_sql,
    utc,
    write_table,
)


@pytest.fixture
def data(spark, awkward_data):
    return DataFolder(spark, str(awkward_data))


def read_versioned_table(spark, location):
    return VersionedTable(spark, location).read()


def write_small_inputs(base_dir, *readings):
    return {
        "telemetry": write_table(base_dir / "telemetry", readings, schemas.TELEMETRY),
        "params": write_table(
            base_dir / "params", [building()], schemas.BUILDING_PARAMS
        ),
        "target": str(base_dir / "target"),
    }


def test_failed_indicator_preserves_existing_rows_and_rerun_completes(
    spark, data, awkward_data, monkeypatch
):
    kpi_edi = data.copy_of("kpi_edi")
    kpi_viv = data.copy_of("kpi_viv")
    options = data.locations("telemetry", "params", "profiles") | data.outputs(
        "exports"
    )
    options |= {"building_target": kpi_edi, "dwelling_target": kpi_viv, "as_of": AS_OF}

    with monkeypatch.context() as patched, pytest.raises(
        ExceptionGroup, match=": KPI_03"
    ):
        patched.setattr(indicators, "kpi_silo_autonomy", lambda *_: 1 / 0)
        indicators.publish_portfolio(spark, **options, end=WEEK_END)
    silo_filter = "kpi_id = 'KPI_03'"
    assert_same_table(
        read_versioned_table(spark, kpi_edi).filter(silo_filter),
        data.kpi_edi.filter(silo_filter),
    )
    exports_dir = Path(options["exports"])
    assert json.loads((exports_dir / "007" / "KPI_20.json").read_text())["data"]
    assert (
        json.loads((exports_dir / "silent" / "KPI_19.json").read_text())["data"] == []
    )

    data.copy_of("kpi_edi")
    indicators.publish_portfolio(spark, **options, end=WEEK_END)
    assert_same_table(
        union_result_tables(
            read_versioned_table(spark, kpi_edi), read_versioned_table(spark, kpi_viv)
        ),
        run_sql(publishing_sql.PORTFOLIO_KPI_RUN, awkward_data),
    )


def test_failed_export_leaves_target_table_unchanged(spark, data, tmp_path):
    (tmp_path / "007").write_text("a file where the building's folder belongs")
    target = data.copy_of("kpi_edi")
    options = data.locations("telemetry", "params") | {"target": target, "as_of": AS_OF}
    with pytest.raises(Exception, match="007"):
        indicators.publish_co2_reduction(spark, **options, exports=str(tmp_path))
    assert_same_table(read_versioned_table(spark, target), data.kpi_edi)


@pytest.mark.parametrize("spoiled", ["telemetry", "params", "profiles"])
def test_missing_input_column_fails_before_writing(spark, data, tmp_path, spoiled):
    options = data.locations("telemetry", "params", "profiles")
    table = pq.read_table(options[spoiled])
    options[spoiled] = str(tmp_path / "spoiled.parquet")
    pq.write_table(table.remove_column(table.num_columns - 1), options[spoiled])
    options |= data.outputs("building_target", "dwelling_target", "exports")
    with pytest.raises(InputError, match="is missing"):
        indicators.publish_portfolio(spark, **options, as_of=AS_OF)
    assert not Path(options["exports"]).parent.exists()


@pytest.mark.parametrize(("faulty", "kind"), [(1, None), (2, "string"), (3, None)])
def test_schema_mismatch_in_any_file_fails_before_writing(
    spark, tmp_path, faulty, kind
):
    options = write_small_inputs(tmp_path, make_reading(METER, "2022-05-01", biomass=1))
    valid_table = pq.read_table(options["telemetry"])
    input_dir = tmp_path / "five files ñ%41"
    invalid_table = valid_table.drop_columns(schemas.BIOMASS)
    if kind:
        invalid_table = invalid_table.append_column(
            schemas.BIOMASS, valid_table[schemas.BIOMASS].cast(kind)
        )
    input_dir.mkdir()
    for i in range(5):
        pq.write_table(
            invalid_table if i == faulty else valid_table, input_dir / f"{i}.parquet"
        )
    options["telemetry"] = str(input_dir)
    with pytest.raises(
        InputError, match=f"{faulty}.parquet: column {schemas.BIOMASS} is"
    ):
        indicators.publish_silo_autonomy(spark, **options)
    with pytest.raises(InputError, match=f"{faulty}.parquet"):
        telemetry.split_telemetry(
            spark, **options, quarantine=str(tmp_path / "target" / "q")
        )
    assert not (tmp_path / "target").exists()


def test_sensors_are_filtered_by_per_building_config_pattern(spark, tmp_path):
    # The settings files are synthetic test data.
    patterns = {
        "usual": None,
        "own": r".*:room\d",
        "unmatched": ":vent",
        "invalid": "a)(b",
    }
    config_bodies = [
        f"[DEFAULT]\nedificio = {name}\n[kpi_06]\nnivel_co2_limite_superior = 1000\n"
        + (f"entity_vent = {pattern}" if pattern else "")
        for name, pattern in patterns.items()
    ]
    config_rows = [
        (i, utc("2022-01-01"), body)
        for i, body in enumerate([*config_bodies, "stray line"])
    ]
    buildings = [*patterns, "no file"]
    devices = [SENSOR, "urn:ngsd-ld:viv09:room1"]
    readings = [
        make_reading(device, "2022-09-10", name, co2=1500)
        for name in buildings
        for device in devices
    ]
    existing_rows = [
        (name, "KPI_06", "old", "", 0, utc("2020-01-01")) for name in buildings
    ]
    outputs = "params_target building_target dwelling_target exports quarantine".split()
    options = {name: str(tmp_path / name) for name in outputs}
    source = write_table(tmp_path / "old", existing_rows, schemas.KPI_VIV)
    result_tables.copy_results(
        spark, table="kpi_viv", source=source, target=options[outputs[2]]
    )

    options["configs"] = write_table(
        tmp_path / "configs", config_rows, schemas.CONFIG_FILES
    )
    options["telemetry"] = write_table(
        tmp_path / "telemetry", readings, schemas.TELEMETRY
    )
    rejected_df = settings.publish_from_settings(spark, **options, as_of=AS_OF)
    assert_rows(
        rejected_df.selectExpr("config_id", "left(reason, 6)"),
        [(3, "entity"), (4, "line 1")],
    )
    assert_rows(
        read_versioned_table(spark, options["dwelling_target"]).select(
            "edificio_id", "v"
        ),
        [("usual", "viv01"), ("own", "viv09"), ("invalid", "old"), ("no file", "old")],
    )

    params_path = options["params_target"]
    shared_options = {name: options[name] for name in ("configs", "quarantine")}
    settings.update_params(
        spark, **shared_options, params=params_path, target=params_path
    )
    assert_rows(
        read_versioned_table(spark, params_path).select(
            "edificio_id", "sensor_pattern"
        ),
        patterns.items(),
    )


def test_request_overwrites_only_requested_indicator_partition(spark, data, tmp_path):
    target = data.copy_of("kpi_edi")
    files_before = set(read_versioned_table(spark, target).inputFiles())
    for name, request_rows in (("none", []), ("one", [(1, "007", "KPI_20", AS_OF)])):
        requests = write_table(tmp_path / name, request_rows, schemas.RUN_REQUESTS)
        options = data.locations("telemetry", "params") | {
            "requests": requests,
            "target": target,
        }
        files_after = on_request.recompute_building_requests(
            spark, **options
        ).inputFiles()
    assert {Path(file).parent.name for file in files_before - set(files_after)} == {
        "part=KPI_20"
    }


def test_counter_column_and_sensor_pattern_are_configurable(spark, tmp_path):
    options = write_small_inputs(
        tmp_path,
        make_reading(METER, "2022-08-31 01:00", biomass=0, gas=0),
        make_reading(METER, "2022-08-31 02:00", biomass=1, gas=952),
        make_reading(SENSOR, "2022-08-30 23:00", temp=30),
        make_reading("urn:ngsd-ld:viv09:room1", "2022-08-30 23:00", temp=30),
    )
    silo_df = indicators.publish_silo_autonomy(
        spark, **options, biomass_col=schemas.GAS
    )
    assert_rows(silo_df.select("v_01"), [(40000,)])

    energy_df = indicators.publish_energy_savings(
        spark,
        **options,
        exports=str(tmp_path / "exports"),
        as_of=AS_OF,
        whole_months=True,
    )
    assert_rows(
        energy_df.select("v_02"), [((2920.4 * 84 * 0.04 - 953) * 0.08,)], tolerance=1e-6
    )

    options |= {
        "target": str(tmp_path / "viv"),
        "pattern": r".*:room\d",
        "zone": "Europe/Madrid",
    }
    discomfort_df = indicators.publish_discomfort_hours(
        spark, **options, start=date(2022, 8, 1), end=AS_OF
    )
    assert_rows(
        discomfort_df.select("v", "fecha", "v_01"), [("viv09", "2022-08-31", 1)]
    )


def test_monthly_append_is_idempotent(spark, tmp_path):
    readings = make_reading(METER, "2022-07-31 23:59"), make_reading(
        METER, "2022-08-01"
    )
    options = write_small_inputs(tmp_path, *readings)
    for month in (7, 8, 7):
        result_df = indicators.append_energy_month(
            spark, **options, month=date(2022, month, 9)
        )
    assert_rows(result_df.select("fecha"), [("2022-07",), ("2022-08",)])


def test_incremental_loads_are_idempotent_and_order_independent(
    spark, data, awkward_data
):
    cutoffs = [None, datetime(2022, 3, 15, 12), datetime(2022, 8, 15, 12), None]
    for load_id in (3, 1, 3, 2):
        daily_df = telemetry.update_daily_counters(
            spark,
            **data.locations("telemetry", "params"),
            **data.outputs("target"),
            load=load_id,
            received_since=cutoffs[load_id - 1],
            received_before=cutoffs[load_id],
        )
    assert_same_table(
        daily_df, run_sql(intake_sql.INCREMENTAL_DAILY_COUNTERS, awkward_data)
    )


def test_merging_overlapping_message_batches_matches_single_batch(
    spark, data, awkward_data, tmp_path
):
    messages = pq.read_table(data.location("gateway_messages"))
    outputs = data.outputs("target", "quarantine")
    for name, batch in (("late", messages[150:]), ("early", messages[:250])):
        pq.write_table(batch, tmp_path / name)
        merged_df = telemetry.merge_messages(
            spark,
            messages=str(tmp_path / name),
            **data.locations("params"),
            **outputs,
            start_from=data.location("etbuilding"),
        )
    assert_same_table(
        merged_df, run_sql(intake_sql.MERGE_GATEWAY_MESSAGES, awkward_data)
    )
    rejected = run_sql(
        f"{intake_sql.INGEST_GATEWAY_MESSAGES} WHERE status <> 'ok'", awkward_data
    )
    assert_same_table(
        read_versioned_table(spark, outputs["quarantine"]).select(
            "message_id", "status"
        ),
        rejected.select(["message_id", "status"]),
    )


def test_message_ingestion_is_idempotent(spark, data):
    options = data.locations("messages", "params") | data.outputs(
        "target", "quarantine", "landing"
    )
    for _ in range(2):
        status_df = telemetry.ingest_messages(spark, **options)
    accepted_df = read_versioned_table(spark, options["target"])
    rejected_df = read_versioned_table(spark, options["quarantine"])
    assert accepted_df.schema == schemas.TELEMETRY
    assert_same_table(accepted_df, pq.read_table(options["landing"]))
    assert accepted_df.count() == status_df.filter("status = 'ok'").count()
    assert (
        accepted_df.count() + rejected_df.count()
        == pq.read_metadata(options["messages"]).num_rows
    )


def test_split_telemetry_routes_each_row_unchanged_to_target_or_quarantine(spark, data):
    options = data.locations("telemetry", "params") | data.outputs(
        "target", "quarantine"
    )
    telemetry.split_telemetry(spark, **options, ranges={"nivel_co2": (0, 700)})
    valid_df = read_versioned_table(spark, options["target"])
    rejected_df = read_versioned_table(spark, options["quarantine"])
    assert_same_table(
        valid_df.union(rejected_df.drop("verdict")), pq.read_table(options["telemetry"])
    )
    assert collect_rows(valid_df.selectExpr("max(nivel_co2)")) == [(700,)]


def test_repair_results_is_idempotent(spark, data):
    first_output = data.output("once")
    second_output = data.output("twice")
    tables = data.locations("kpi_edi", "kpi_viv")
    first_report = result_tables.repair_results(spark, **tables, output=first_output)
    second_report = result_tables.repair_results(
        spark,
        kpi_edi=f"{first_output}/kpi_edi",
        kpi_viv=f"{first_output}/kpi_viv",
        output=second_output,
    )
    assert second_report.filter("needs_rerun OR rows_before != rows_after").isEmpty()
    totals_df = first_report.groupBy("target").sum("rows_after", "rows_quarantined")
    for name, n_retained, n_quarantined in totals_df.collect():
        assert (
            read_versioned_table(spark, f"{first_output}/{name}").count() == n_retained
        )
        assert (
            read_versioned_table(spark, f"{first_output}/quarantine/{name}").count()
            == n_quarantined
            > 0
        )
        assert_same_table(
            read_versioned_table(spark, f"{second_output}/{name}"),
            read_versioned_table(spark, f"{first_output}/{name}"),
        )
