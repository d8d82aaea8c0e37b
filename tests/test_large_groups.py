"""Compare operators that split large groups with plain Python applied to each whole group."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from heatledger.operators.lookups import (
    N_SALT_BUCKETS,
    find_skewed_buildings,
    join_lookup,
)
from heatledger.operators.ranks import exact_median, value_ranks
from heatledger.operators.series import constant_runs, with_neighbours
from heatledger.schemas import DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from heatledger.session import fits_broadcast
from tests.support import assert_rows, frame, collect_rows, utc

VALUES_SCHEMA = build_schema(key=STRING, value=DOUBLE)
POINTS_SCHEMA = build_schema(key=STRING, time_index=TIMESTAMP, value=DOUBLE, day=DATE)


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(5)
    samplers = [
        lambda: float(rng.randint(-2, 2)),
        lambda: rng.gauss(0, 1) * 10 ** rng.randint(-300, 300),
        lambda: 20 + rng.random() * 1e-3,
        lambda: rng.choice([0.0, -0.0, 5e-324]),
    ]
    return {
        f"{sampler_index} {size}": [sampler() for _ in range(size)]
        for sampler_index, sampler in enumerate(samplers)
        for size in (1, 2, 3, 4, 101, 200)
    }


def make_values_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    return frame(spark, [*rows, ("only nulls", None)], VALUES_SCHEMA)


def test_exact_median(spark, groups):
    assert_rows(
        exact_median(make_values_df(spark, groups), ["key"], "value"),
        [
            (key, statistics.median(values), len(values))
            for key, values in groups.items()
        ],
        tolerance=0,
    )


def test_value_ranks(spark, groups):
    assert_rows(
        value_ranks(make_values_df(spark, groups), ["key"], "value"),
        [
            (
                key,
                value,
                values.count(value),
                sum(other < value for other in values),
                len(values),
            )
            for key, values in groups.items()
            for value in set(values)
        ],
        tolerance=0,
    )


@pytest.fixture(scope="module")
def points(spark):
    """Generate time series with intervals from minutes to weeks and runs of constant values."""
    rng, rows = random.Random(9), []
    for interval_minutes, length in itertools.product(
        (10, 360, 1440, 20_000), (1, 2, 150)
    ):
        time, value = utc("1969-12-30"), 0
        for _ in range(length):
            time += timedelta(minutes=interval_minutes * rng.randint(1, 3))
            value = value if rng.random() < 0.7 else rng.randint(0, 2)
            rows.append((f"{interval_minutes} {length}", time, value, time.date()))
    return frame(spark, rows, POINTS_SCHEMA)


def test_neighbours_are_found_across_day_boundaries_and_gaps(points):
    expected = []
    for _, group in itertools.groupby(collect_rows(points), key=lambda row: row[0]):
        padded = [(None, None, None), *group, (None, None, None)]
        for prev_row, row, next_row in zip(
            padded, padded[1:], padded[2:], strict=False
        ):
            expected.append((*row, *prev_row[1:3], *next_row[1:3]))
    assert_rows(with_neighbours(points.repartition(5), ["key"], "value"), expected)
    assert_rows(
        with_neighbours(points, ["key"], "value", wanted="value < previous_value"),
        [row for row in expected if row[5] is not None and row[2] < row[5]],
    )


@pytest.mark.parametrize("shortest", [1, 6])
def test_constant_runs_are_merged_across_day_boundaries(points, shortest):
    runs = (
        list(run)
        for _, run in itertools.groupby(collect_rows(points), key=lambda row: row[::2])
    )
    assert_rows(
        constant_runs(points.repartition(5), ["key"], f"n_instants >= {shortest}"),
        [
            (*run[0][:2], run[-1][1], len(run), run[0][2])
            for run in runs
            if len(run) >= shortest
        ],
    )


def test_join_salts_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", N_SALT_BUCKETS)
    skewed_df = session.range(30_000, numPartitions=40)
    skewed_df = skewed_df.selectExpr("id", "if(id % 3 = 0, 0, id) AS edificio_id")
    lookup_df = session.range(15_000).selectExpr("id AS edificio_id", "-id AS found")
    assert not fits_broadcast(lookup_df)
    assert (
        find_skewed_buildings(skewed_df)
        == find_skewed_buildings(skewed_df.where("edificio_id = 0"))
        == [0]
    )

    joined_df = join_lookup(skewed_df, lookup_df, how="left")
    with_partition_ids = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert with_partition_ids.to_pandas().task.value_counts().max() < 3_000
    input_rows = [(row_id if row_id % 3 else 0, row_id) for row_id in range(30_000)]
    assert_rows(
        with_partition_ids.drop_columns("task"),
        [(key, row_id, -key if key < 15_000 else None) for key, row_id in input_rows],
    )
