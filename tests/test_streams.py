"""Tests that streaming results are correct regardless of input batching or point of failure."""

import itertools
import json
import os
import random
import time
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heatledger.plans import live_sql
from heatledger.plans.folder import ALARM_THRESHOLD_PCT, DataFolder
from heatledger.schemas import (
    BIOMASS,
    BUILDING_PARAMS,
    GATEWAY_MESSAGES,
    BUILDING_PARAMS_WITH_PATTERN,
    TELEMETRY,
)
from heatledger.sources.columns import InputError
from heatledger.sources.files import Folder
from heatledger.sources.tables import VersionedTable
from heatledger.streaming import devices, gateway, meters, rooms, summaries
from tests.support import (
    METER,
    SENSOR,
    assert_rows,
    assert_same_table,
    building,
    make_reading,
    run_sql,
    running_ahead,
    get_selected_param_values,
    utc,
    write_table,
)

track_alarms = partial(rooms.track_discomfort_alarms, threshold_pct=ALARM_THRESHOLD_PCT)

# Maps each DuckDB query name to its stream function and required inputs other than telemetry.
STREAMS = {
    "STREAM_DISCOMFORT_ALARMS": (track_alarms, "params"),
    "STREAM_COLD_WITHOUT_HEAT": (rooms.track_cold_without_heat, "params"),
    "STREAM_DISCOMFORT_HOURS": (rooms.track_discomfort_hours, "params"),
    "STREAM_HOURLY_GAUGE_MEANS": (rooms.track_hourly_means,),
    "STREAM_SILO_AUTONOMY": (meters.track_silo_stock, "params"),
    "STREAM_MONTHLY_SAVINGS": (meters.track_monthly_savings, "params", "profiles"),
    "STREAM_TELEMETRY_ARCHIVE": (devices.archive_telemetry,),
    "STREAM_DEVICE_STATUS": (devices.track_devices,),
}


@pytest.fixture(scope="module")
def stop_after():
    """Map each output directory to the number of table commits after which to inject a failure."""
    remaining_commits = {}
    add_text = Folder.add_text

    def add_text_with_failure(folder, name, text):
        add_text(folder, name, text)
        for output in list(remaining_commits):
            if output in folder.uri():
                remaining_commits[output] -= 1
                if remaining_commits[output] == 0:
                    raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "add_text", add_text_with_failure)
        # Lower the limit so that the third batch triggers compaction of the summary tables.
        patch.setattr(summaries, "MAX_PIECES", 2)
        yield remaining_commits


@pytest.fixture(scope="module")
def results(request, spark, awkward_data, tmp_path_factory, stop_after):
    readings = pq.read_table(awkward_data / "etbuilding.parquet")
    # The first batch is a random half of the rows. The other two backfill the rest, newer rows first.
    indices = random.Random(2).sample(range(len(readings)), len(readings))
    first, rest = indices[::2], sorted(indices[1::2])
    batches = [first, rest[len(rest) // 2 :], rest[: len(rest) // 2]]

    def run_scenario(name, base_dir):
        stream, *inputs = STREAMS[name]
        landing = base_dir / "landing"
        output = str(base_dir / "output")
        landing.mkdir()
        locations = DataFolder(spark, str(awkward_data)).locations(*inputs)
        run_stream = partial(
            stream, spark, telemetry=str(landing), output=output, **locations
        )

        pq.write_table(readings.take(batches[0]), landing / "0.parquet")
        run_stream()
        pq.write_table(readings.take(batches[1]), landing / "1.parquet")
        for num_commits in itertools.count(1):
            stop_after[output] = num_commits
            try:
                run_stream()
                break
            except StreamingQueryException as exc:
                assert "stopped for the test" in str(exc)
        assert num_commits > 1, "the stream was never stopped"
        stop_after[output] = -1
        pq.write_table(readings.take(batches[2]), landing / "2.parquet")
        # Simulate a backlog file being moved in: its mtime is a month older than the earlier files'.
        os.utime(landing / "2.parquet", (time.time() - 30 * 86400,) * 2)
        return run_stream().toArrow()

    tasks = {
        name: partial(run_scenario, name, tmp_path_factory.mktemp(name))
        for (name,) in get_selected_param_values(request, "name")
    }
    with running_ahead(tasks) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_query_despite_reordering_backfill_and_restarts(
    results, awkward_data, name
):
    assert_same_table(
        results[name].result(), run_sql(getattr(live_sql, name), awkward_data)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes readings to a new landing file and runs a stream incrementally."""
    file_ids = itertools.count()

    def write_and_run(stream, *readings, **options):
        write_table(
            tmp_path / "landing" / f"{next(file_ids)}.parquet", readings, TELEMETRY
        )
        return stream(
            spark,
            telemetry=str(tmp_path / "landing"),
            output=str(tmp_path / "output"),
            **options,
        )

    return write_and_run


@pytest.fixture
def params(tmp_path):
    return write_table(tmp_path / "params", [building()], BUILDING_PARAMS)


def test_late_reading_retracts_raised_and_cleared_events_months_apart(deliver, params):
    hot_reading = make_reading(SENSOR, "2022-01-10", temp=28)
    normal_reading = make_reading(SENSOR, "2022-06-10", temp=21)
    alarms_df = deliver(track_alarms, hot_reading, normal_reading, params=params)
    assert_rows(alarms_df.select("event"), [("raised",), ("cleared",)])
    late_reading = make_reading(SENSOR, "2022-01-10 00:30", temp=20)
    assert_rows(deliver(track_alarms, late_reading, params=params), [])


def test_late_meter_reading_retracts_cold_without_heat_finding(deliver, params):
    idle_readings = [
        make_reading(METER, f"2022-01-10 0{hour}:00", biomass=5, gas=5)
        for hour in (1, 2)
    ]
    stream = partial(rooms.track_cold_without_heat, params=params)
    findings_df = deliver(
        stream, *idle_readings, make_reading(SENSOR, "2022-01-10 05:00", temp=15)
    )
    assert_rows(findings_df.select("cold_hours", "lowest_temp"), [(1, 15)])
    assert_rows(deliver(stream, make_reading(METER, "2022-01-10 23:00", gas=6)), [])


def test_backdated_refill_resets_silo_stock_series(deliver, params, tmp_path):
    def make_daily_readings(day):
        return [
            make_reading(METER, f"2022-04-{day} {hour}:00", biomass=hour * 10)
            for hour in (10, 20)
        ]

    stock_df = deliver(
        meters.track_silo_stock,
        *make_daily_readings(10),
        *make_daily_readings(11),
        params=params,
    )
    assert_rows(stock_df.select("remaining_kwh"), [(40852,), (40752,)])

    updated_rows = [building(refill_date=date(2022, 4, 11))]
    params = write_table(tmp_path / "new params", updated_rows, BUILDING_PARAMS)
    assert_rows(
        deliver(
            meters.track_silo_stock, *make_daily_readings(12), params=params
        ).select("day", "remaining_kwh"),
        [(date(2022, 4, 11), 40852), (date(2022, 4, 12), 40752)],
    )


def make_biomass_readings(month_day, meter=METER):
    return [
        make_reading(meter, f"2022-{month_day} {hour}:00", biomass=hour * 10)
        for hour in (10, 20)
    ]


def test_param_changes_apply_without_new_readings(spark, tmp_path):
    readings = [
        *make_biomass_readings("03-31"),
        *make_biomass_readings("04-10"),
        *make_biomass_readings("05-12"),
        *make_biomass_readings("05-20", "spare"),
    ]
    locations = {"telemetry": write_table(tmp_path / "readings", readings, TELEMETRY)}
    for i, (overrides, expected) in enumerate(
        [
            ({"refill_date": None}, []),
            ({"refill_date": date(2022, 4, 10)}, [(10, 40852), (12, 40752)]),
            (
                {"refill_date": date(2022, 3, 1)},
                [(31, 40852), (10, 40752), (12, 40652)],
            ),
            ({"refill_date": date(2022, 4, 11), "fuel_kwh_per_kg": 1}, [(12, 9660)]),
            ({"meter_entity": "spare"}, [(20, 40852)]),
            ({"refill_date": None}, []),
        ]
    ):
        params = write_table(
            tmp_path / f"params {i}", [building(**overrides)], BUILDING_PARAMS
        )
        stock_df = meters.track_silo_stock(
            spark, **locations, params=params, output=f"{tmp_path}/out"
        )
        assert_rows(stock_df.selectExpr("dayofmonth(day)", "remaining_kwh"), expected)


def test_meter_batch_does_not_read_earlier_month_partitions(
    deliver, params, monkeypatch
):
    deliver(
        meters.track_silo_stock,
        *make_biomass_readings("04-10"),
        *make_biomass_readings("05-10"),
        params=params,
    )
    original_read = VersionedTable.read
    scanned_partitions = set()

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        if (
            table.location.endswith(("device_days", "silo_stock"))
            and partitions is not None
        ):
            scanned_partitions.update(file.split("/")[-2] for file in df.inputFiles())
        return df

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    stock_df = deliver(
        meters.track_silo_stock, *make_biomass_readings("07-10"), params=params
    )
    assert_rows(stock_df.select("remaining_kwh"), zip([40852, 40752, 40652]))
    assert scanned_partitions == {"part=2022-07-01"}


def test_stream_uses_per_building_sensor_pattern(deliver, tmp_path):
    params = write_table(
        tmp_path / "own",
        [building(sensor_pattern=".*:room")],
        BUILDING_PARAMS_WITH_PATTERN,
    )
    hot_readings = (
        make_reading(device, "2022-01-10", temp=30)
        for device in (SENSOR, "urn:ngsd-ld:viv09:room")
    )
    hours_df = deliver(rooms.track_discomfort_hours, *hot_readings, params=params)
    assert_rows(hours_df.select("v"), [("viv09",)])


@pytest.mark.parametrize("stream", [devices.archive_telemetry, devices.track_devices])
def test_stream_fails_when_invalid_file_arrives_after_startup(
    spark, tmp_path, monkeypatch, stream
):
    valid_file = write_table(
        tmp_path / "sound", [make_reading(METER, "2022-01-10", biomass=5)], TELEMETRY
    )
    landing_file = tmp_path / "landing" / "0.parquet"
    add_text = Folder.add_text
    landing_file.parent.mkdir()
    run_stream = partial(
        stream,
        spark,
        telemetry=str(landing_file.parent),
        output=str(tmp_path / "output"),
    )

    def inject_invalid_file(folder, name, text):
        pq.write_table(pq.read_table(valid_file).drop_columns(BIOMASS), landing_file)
        add_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=f"{BIOMASS} is missing"
    ):
        patch.setattr(Folder, "add_text", inject_invalid_file)
        run_stream()
    pq.write_table(pq.read_table(valid_file), landing_file)
    assert_rows(run_stream().select(BIOMASS), [(5,)])


def test_gateway_messages_propagate_to_kpi_tables_and_downstream_streams(
    spark, tmp_path, params, stop_after
):
    output = tmp_path / "output"
    results_dir = tmp_path / "output results"
    run_stream = partial(
        gateway.track_indicators,
        spark,
        messages=str(tmp_path / "messages"),
        params=params,
        building_target=str(results_dir / "buildings"),
        dwelling_target=str(results_dir / "dwellings"),
        output=str(output),
        as_of=date(2022, 4, 15),
        start_from=write_table(
            tmp_path / "history", make_biomass_readings("04-10"), TELEMETRY
        ),
    )

    def make_message(message_id, entity_id, **measures):
        # The payloads are synthetic test data.
        epoch_ms = int(utc("2022-04-10 20:00").timestamp() * 1000)
        payload = json.dumps(
            {"entity_id": entity_id, "time_index": epoch_ms, **measures}
        )
        return message_id, "b0", utc("2022-04-11"), payload

    valid_messages = [
        make_message(1, METER, **{BIOMASS: 900}),
        make_message(2, SENSOR, nivel_co2=2000),
    ]
    write_table(
        tmp_path / "messages" / "0.parquet",
        [*valid_messages, make_message(3, "")],
        GATEWAY_MESSAGES,
    )
    run_stream()
    corrections = [make_message(4, METER, **{BIOMASS: 152})]
    write_table(tmp_path / "messages" / "1.parquet", corrections, GATEWAY_MESSAGES)
    for num_commits in (2, 3):
        stop_after[str(output)] = num_commits
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_stream()
    run_stream()

    def read_latest_snapshot(table_name):
        return pq.read_table(
            max((output / "snapshots" / table_name).glob("0*"))
        ).select(["v_01"])

    assert_rows(read_latest_snapshot("kpi_edi"), [(40900,)])
    assert_rows(read_latest_snapshot("kpi_viv"), [(1,)])
    assert VersionedTable(spark, str(results_dir / "dwellings")).version == 1
    quarantine_df = VersionedTable(spark, str(output / "quarantine")).read()
    assert_rows(quarantine_df.select("message_id", "status"), [(3, "no_entity")])
    devices_df = devices.track_devices(
        spark, telemetry=f"{output}/accepted", output=f"{tmp_path}/d"
    )
    assert_rows(devices_df.select("entity_id", "n_rows"), [(METER, 2), (SENSOR, 1)])


def test_readings_over_one_day_late_are_routed_to_late_readings_table(
    spark, deliver, tmp_path
):
    means_df = deliver(
        rooms.track_hourly_means,
        make_reading(SENSOR, "2022-01-10", temp=20, received_at=utc("2022-01-11")),
        make_reading(
            SENSOR, "2022-01-10", temp=30, received_at=utc("2022-01-11 00:00:00.001")
        ),
    )
    assert_rows(means_df.select("n_rows", "mean_temp"), [(1, 20)])
    late_df = VersionedTable(spark, str(tmp_path / "output" / "late_readings")).read()
    assert_rows(late_df.select("temperatura_ambiente"), [(30,)])


def test_stream_rejects_wrong_input_schema_at_startup(spark, params, tmp_path):
    with pytest.raises(InputError, match="entity_id is missing"):
        devices.archive_telemetry(
            spark, telemetry=params, output=str(tmp_path / "output")
        )


def test_stream_rejects_checkpoint_from_another_stream(deliver):
    deliver(devices.archive_telemetry, make_reading(SENSOR, "2022-01-10"))
    with pytest.raises(ValueError, match="output of the archive stream"):
        deliver(devices.track_devices)


def test_stream_starts_on_empty_directory_and_processes_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    landing.mkdir()
    locations = {"telemetry": str(landing), "output": str(output)}
    run_stream = partial(
        devices.archive_telemetry, spark, **locations, every="1 second"
    )
    with running_ahead({"archive": run_stream}) as futures:

        def wait_for(condition):
            deadline = time.monotonic() + 120
            while not condition() and not futures["archive"].done():
                assert time.monotonic() < deadline
                time.sleep(0.1)

        try:
            wait_for(lambda: spark.streams.active)
            for batch_id in range(2):
                rows = [
                    make_reading(SENSOR, "2022-01-10", temp=temp)
                    for temp in (20, 21 + batch_id)
                ]
                write_table(landing / ".partial", rows, TELEMETRY)
                (landing / ".partial").rename(landing / f"{batch_id}.parquet")
                wait_for((output / "checkpoint" / "commits" / str(batch_id)).exists)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(
        futures["archive"].result().select("temperatura_ambiente"), zip([20, 21, 22])
    )
