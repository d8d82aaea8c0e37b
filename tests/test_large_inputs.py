"""Check that large inputs produce small tasks, no redundant shuffles and correct results.

The test tables are tiny. Setting ``fileCompressionFactor`` inflates Spark's size estimates,
so the library treats them as large.
"""

import re
from datetime import timedelta

import pytest

from heatledger.jobs.telemetry import MERGED_LAYOUT, merge_readings
from heatledger.models.heating_signature import with_outdoor_temperature
from heatledger.models.wasteful_operation import build_daily_features
from heatledger.operators.counter_steps import (
    counter_points,
    interpolated_daily_use,
    metered_days,
    remove_glitches,
)
from heatledger.operators.series import distinct_by_day, spread_buildings
from heatledger.plans.catalogue import QUERIES
from heatledger.plans.folder import DataFolder
from heatledger.schemas import GAS, OUTDOOR_TEMPERATURE, TELEMETRY
from heatledger.session import checkpointed
from heatledger.sources.tables import VersionedTable
from heatledger.streaming.devices import archive_telemetry
from tests.support import (
    METER,
    assert_rows,
    make_reading,
    collect_rows,
    telemetry,
    utc,
    write_table,
)
from tests.test_physical_plans import get_physical_plan


def mock_input_size(spark, location, size_mb):
    """Return a session that estimates the Parquet files at ``location`` as ``size_mb`` MiB."""
    files = [location] if location.is_file() else location.rglob("*.parquet")
    factor = (size_mb << 20) / sum(file.stat().st_size for file in files)
    session = spark.newSession()
    session.conf.set("spark.sql.sources.fileCompressionFactor", str(factor))
    return session


def get_day_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle by day that AQE cannot coalesce."""
    pattern = r"\bExchange hashpartitioning\(.*day#\d+, (\d+)\), REPARTITION_BY_NUM"
    return [
        int(count)
        for count in re.findall(pattern, re.sub("ReusedExchange.*", "", plan))
    ]


@pytest.fixture
def large(spark, awkward_data):
    return mock_input_size(spark, awkward_data / "etbuilding.parquet", 100)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensors",
        "counter_use_reconciliation",
        "interpolated_daily_use",
        "reset_safe_daily_use",
        "meter_resets",
    ],
)
def test_day_shuffle_partitions_scale_with_input_size(spark, large, awkward_data, name):
    larger = mock_input_size(spark, awkward_data / "etbuilding.parquet", 10_000)
    baseline_df, large_df, larger_df = (
        QUERIES[name](session, str(awkward_data)) for session in (spark, large, larger)
    )
    assert (
        min(get_day_shuffle_partition_counts(get_physical_plan(large_df)), default=0)
        >= 10
    )
    assert (
        min(get_day_shuffle_partition_counts(get_physical_plan(larger_df)), default=0)
        >= 1000
    )
    assert_rows(large_df, collect_rows(baseline_df))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    return plans


def test_history_is_shuffled_only_once_across_merges(spark, tmp_path, written_plans):
    def make_hourly_readings(hours, **values):
        times = (utc("2022-01-31") + timedelta(hours=hour) for hour in hours)
        return [make_reading(METER, time, **values) for time in times]

    history_df = telemetry(spark, make_hourly_readings(range(48), gas=1) * 2)
    merge_readings(VersionedTable(spark, str(tmp_path), MERGED_LAYOUT), history_df)
    assert written_plans.pop().count("Exchange") == 1

    session = mock_input_size(spark, tmp_path, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = VersionedTable(session, str(tmp_path))
    corrected = make_hourly_readings([3, 30, 800], gas=2, received_at=utc("2022-04-01"))
    outdated = make_hourly_readings([4], gas=3, received_at=utc("2022-01-01"))
    for _ in range(2):
        merge_readings(table, telemetry(session, corrected + outdated))
    copy_plans = [plan for plan in written_plans if "Sort" not in plan]
    assert len(copy_plans) == 2 + 3
    assert not any("Exchange" in plan.partition("FileScan")[0] for plan in copy_plans)
    expected = make_hourly_readings({*range(48)} - {3, 30}, gas=1) + corrected
    assert_rows(
        table.read().drop("message_id"), collect_rows(telemetry(spark, expected))
    )
    assert not table.crowded_partitions()


def test_merge_is_correct_when_key_filter_is_saturated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("heatledger.sources.tables._FILTER_WORDS", 1)
    history = [make_reading(f"meter {i}", "2022-01-01", gas=1) for i in range(200)]
    merge_readings(
        VersionedTable(spark, str(tmp_path), MERGED_LAYOUT), telemetry(spark, history)
    )
    session = mock_input_size(spark, tmp_path, 100)
    table = VersionedTable(session, str(tmp_path))
    corrected = [make_reading(f"meter {i}", "2022-01-01", gas=2) for i in range(40)]
    merge_readings(table, telemetry(session, corrected))
    expected_df = telemetry(spark, corrected + history[40:])
    assert_rows(table.read().drop("message_id"), collect_rows(expected_df))


def test_glitch_detection_shuffles_points_by_day_once(large, awkward_data):
    data = DataFolder(large, str(awkward_data))
    daily_use_df = interpolated_daily_use(
        remove_glitches(counter_points(data.readings, data.params))
    )
    daily_use_df.collect()
    n_point_partitions, n_glitch_day_partitions = get_day_shuffle_partition_counts(
        get_physical_plan(daily_use_df)
    )
    assert n_point_partitions == n_glitch_day_partitions >= 10


@pytest.mark.parametrize(
    "name",
    [
        "corrected_savings_ledger",
        "detect_wasteful_operation",
        "fit_heating_signature",
    ],
)
def test_spike_detection_uses_many_small_partitions(
    spark, sample_data, monkeypatch, name
):
    large_session = mock_input_size(spark, sample_data / "etbuilding.parquet", 100)
    plans = []

    def spy_checkpointed(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(
        "heatledger.operators.counter_steps.checkpointed", spy_checkpointed
    )
    large_df, baseline_df = (
        QUERIES[name](session, str(sample_data)) for session in (large_session, spark)
    )
    assert min(get_day_shuffle_partition_counts(plans[0]), default=0) >= 10
    assert re.search(r"scope#\d+, \d\d+\), REPARTITION_BY_NUM", plans[0])
    assert_rows(large_df, collect_rows(baseline_df), tolerance=1e-6)


def test_archive_shuffles_each_batch_once(spark, tmp_path, written_plans):
    landing_dir = tmp_path / "landing"
    days = ["2022-01-30", "2022-01-31", "2022-02-01"]
    for i, batch_days in enumerate((days[:2] * 2, days[1:] * 2)):
        rows = [make_reading(METER, day, gas=1) for day in batch_days]
        write_table(landing_dir / f"{i}.parquet", rows, TELEMETRY)
        archive_df = archive_telemetry(
            spark, telemetry=str(landing_dir), output=str(tmp_path / "output")
        )
    assert [len(re.findall(r"\bExchange", plan)) for plan in written_plans] == [1, 1]
    expected_df = telemetry(spark, [make_reading(METER, day, gas=1) for day in days])
    assert_rows(
        archive_df.drop("month_start"), collect_rows(expected_df.drop("received_at"))
    )


def get_final_shuffle_partition_count(df) -> int:
    """Return the partition count of the final shuffle, or 0 if it is not set explicitly."""
    final_exchange = re.search(r"\bExchange .*", get_physical_plan(df))[0]
    return (
        int(match[1])
        if (match := re.search(r"(\d+)\), REPARTITION_BY_NUM", final_exchange))
        else 0
    )


@pytest.fixture
def huge(spark, awkward_data):
    return mock_input_size(spark, awkward_data / "etbuilding.parquet", 10_000)


def test_monthly_reconciliation_partitions_scale_with_input_size(huge, awkward_data):
    assert (
        get_final_shuffle_partition_count(
            QUERIES["counter_use_reconciliation"](huge, str(awkward_data))
        )
        >= 1000
    )


def test_interpolation_partitions_scale_with_input_size(huge, awkward_data):
    assert (
        get_final_shuffle_partition_count(
            QUERIES["interpolated_daily_use"](huge, str(awkward_data))
        )
        >= 1000
    )


def test_interpolation_preserves_partition_count_of_checkpointed_input(
    spark, awkward_data
):
    data = DataFolder(spark, str(awkward_data))
    n_partitions = spark.sparkContext.defaultParallelism + 3
    points_df = counter_points(data.readings, data.params)
    daily_use_df = interpolated_daily_use(
        checkpointed(points_df.repartition(n_partitions))
    )
    assert get_final_shuffle_partition_count(daily_use_df) == n_partitions
    assert_rows(daily_use_df, collect_rows(interpolated_daily_use(points_df)))


def test_reset_safe_daily_use_partitions_scale_with_input_size(huge, awkward_data):
    assert (
        get_final_shuffle_partition_count(
            QUERIES["reset_safe_daily_use"](huge, str(awkward_data))
        )
        >= 1000
    )


def test_meter_reset_day_boundary_partitions_scale_with_input_size(huge, awkward_data):
    assert (
        get_final_shuffle_partition_count(
            QUERIES["meter_resets"](huge, str(awkward_data))
        )
        >= 1000
    )


def test_building_partitions_scale_with_input_size(huge, awkward_data):
    assert (
        get_final_shuffle_partition_count(
            spread_buildings(DataFolder(huge, str(awkward_data)).readings)
        )
        >= 1000
    )


def test_metered_days_and_daily_features_use_many_small_partitions(spark, awkward_data):
    cores = spark.sparkContext.defaultParallelism
    session = mock_input_size(spark, awkward_data / "etbuilding.parquet", 20 * cores)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    data = DataFolder(session, str(awkward_data))
    assert (
        get_final_shuffle_partition_count(metered_days(data.readings, data.params))
        > 2 * cores
    )
    assert (
        get_final_shuffle_partition_count(
            build_daily_features(data.readings, data.params, data.profiles)
        )
        > 2 * cores
    )


def test_weather_join_partitions_scale_with_input_size(spark, tmp_path):
    day = utc("2022-01-01").date()
    location = tmp_path / "outdoors.parquet"
    temperatures = [("a", day, degrees) for degrees in (1.0, 1.0, 4.0, 999.0, None)]
    write_table(location, [*temperatures, ("b", day, 999.0)], OUTDOOR_TEMPERATURE)

    def join_weather(size_mb):
        session = mock_input_size(spark, location, size_mb)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        daily_df = session.createDataFrame(
            [(building_id, day) for building_id in "abc"],
            "edificio_id string, day date",
        )
        return with_outdoor_temperature(daily_df, session.read.parquet(str(location)))

    plan = get_physical_plan(join_weather(10_000))
    assert "ENSURE_REQUIREMENTS" not in plan
    assert min(get_day_shuffle_partition_counts(plan), default=0) >= 1000
    assert_rows(join_weather(100), [("a", day, 2.5)])


@pytest.mark.parametrize(
    ("threshold", "join"), [("1g", "BroadcastHashJoin"), ("-1", "ShuffledHashJoin")]
)
def test_readings_are_buffered_only_after_size_based_repartition(
    huge, awkward_data, threshold, join
):
    huge.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = get_physical_plan(QUERIES["reset_safe_daily_use"](huge, str(awkward_data)))
    downstream_plan, _, upstream_plan = plan.rpartition("REPARTITION_BY_NUM")
    assert "ENSURE_REQUIREMENTS" not in downstream_plan
    assert not re.search("Aggregate|Sort", upstream_plan)
    assert re.search(f"{join} .*BuildRight", upstream_plan)


def test_deduplicates_large_input_within_and_across_files(spark, tmp_path):
    times = [utc("2022-01-01") + timedelta(hours=hours) for hours in (0, 23, 24)]
    distinct_points = [(time, gas) for time in times for gas in (1.0, 2.0, None)]
    for i in range(4):
        rows = [
            make_reading(METER, time, gas=gas) for time, gas in distinct_points[i:] * 50
        ]
        write_table(tmp_path / f"{i}.parquet", rows, TELEMETRY)
    readings = mock_input_size(spark, tmp_path, 100).read.parquet(str(tmp_path))
    deduplicated_df = distinct_by_day(readings, ["entity_id"], GAS)
    n_cross_file_partitions, n_within_file_partitions = (
        get_day_shuffle_partition_counts(get_physical_plan(deduplicated_df))
    )
    assert n_cross_file_partitions == n_within_file_partitions >= 10
    expected = [
        (METER, time.date(), time.replace(tzinfo=None), gas)
        for time, gas in distinct_points
    ]
    assert_rows(deduplicated_df, expected)


def test_gap_detection_scans_large_input_once(spark, large, awkward_data):
    large_df, baseline_df = (
        QUERIES["reporting_gaps"](session, str(awkward_data))
        for session in (large, spark)
    )
    large_df.collect()
    assert get_physical_plan(large_df).count("FileScan") == 1
    assert_rows(large_df, collect_rows(baseline_df))
