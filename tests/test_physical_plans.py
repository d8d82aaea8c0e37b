"""Tests for physical plan properties that determine scalability on a large cluster."""

import contextlib
import io
import re

import pytest

from heatledger.jobs.indicators import silo_rows
from heatledger.models.climate_types import dwelling_climates
from heatledger.plans import comfort, heat_use, quality, savings, silo
from heatledger.plans.catalogue import QUERIES
from heatledger.plans.folder import DataFolder
from heatledger.sources.inputs import StoredTelemetry

REPORT_MODULES = {
    module.__name__ for module in (savings, silo, comfort, heat_use, quality)
}
REPORT_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ in REPORT_MODULES
]
SILO_QUERIES = """kpi_silo_autonomy silo_autonomy_percent silo_days_left building_scorecard
    filter_since_refill cumulative_use silo_remaining_energy tag_kpi shape_kpi_rows""".split()


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def get_telemetry_scan(df) -> str:
    (scan,) = (
        line
        for line in get_physical_plan(df).splitlines()
        if "etbuilding.parquet" in line
    )
    return scan


@pytest.fixture(scope="module")
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return verbose_session


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_has_no_python_udf_cross_join_or_single_partition(
    without_broadcasts, awkward_data, name
):
    plan = get_physical_plan(QUERIES[name](without_broadcasts, str(awkward_data)))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    # Forced broadcasts ignore the size threshold, so they must use only calendar join keys.
    for join_keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan):
        assert re.fullmatch(r"(month\()?month_start#\d+\)?", join_keys)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("kpi_energy_savings", 1), ("kpi_silo_autonomy", 2), ("kpi_discomfort_hours", 2)],
)
def test_indicator_shuffles_only_aggregated_rows(session, sample_data, name, shuffles):
    plan = get_physical_plan(QUERIES[name](session, str(sample_data)))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(edificio_id.*\n(.*)", plan)
    assert len(shuffle_inputs) == shuffles
    assert "partial_" in shuffle_inputs[-1]


def test_co2_scan_pushes_down_time_range_and_reads_one_counter(session, sample_data):
    scan = get_telemetry_scan(savings.kpi_co2_reduction(session, str(sample_data)))
    assert (
        "GreaterThanOrEqual(time_index" in scan and "LessThanOrEqual(time_index" in scan
    )
    assert scan.endswith("time_index:timestamp,termica_primario_2:double>")


def test_discomfort_scan_pushes_down_sensor_suffix_filter(session, sample_data):
    scan = get_telemetry_scan(comfort.kpi_discomfort_hours(session, str(sample_data)))
    assert (
        "StringEndsWith(entity_id,:vent)" in scan
        and "LessThanOrEqual(time_index" in scan
    )
    assert "termica" not in scan


@pytest.mark.parametrize("name", SILO_QUERIES)
def test_silo_query_skips_telemetry_before_earliest_refill(session, sample_data, name):
    lines = get_physical_plan(QUERIES[name](session, str(sample_data))).splitlines()
    (scan,) = (
        line for line in lines if "etbuilding.parquet" in line and "termica" in line
    )
    assert "GreaterThanOrEqual(time_index" in scan


def test_silo_job_skips_telemetry_before_earliest_refill(session, sample_data):
    data = DataFolder(session, str(sample_data))
    silo_df = silo_rows(
        StoredTelemetry(session, data.location("etbuilding")), data.params
    )
    assert "GreaterThanOrEqual(time_index" in get_telemetry_scan(silo_df)


@pytest.mark.parametrize(
    "name", ["reset_safe_daily_use", "stuck_sensors", "reporting_gaps"]
)
def test_raw_readings_are_scanned_once_and_shuffled_only_by_day(
    session, sample_data, name
):
    result_df = QUERIES[name](session, str(sample_data))
    result_df.collect()
    assert get_telemetry_scan(result_df)
    assert not re.search("hashpartitioning.*time_index", get_physical_plan(result_df))


def test_exact_medians_scan_input_once(session, awkward_data):
    climates_df = dwelling_climates(DataFolder(session, str(awkward_data)).readings)
    climates_df.collect()
    assert get_physical_plan(climates_df).count("FileScan") == 1


def test_worst_dwellings_applies_window_group_limit_before_shuffle(
    session, sample_data
):
    plan = get_physical_plan(comfort.worst_dwellings(session, str(sample_data)))
    assert re.search("WindowGroupLimit.*Partial", plan)
