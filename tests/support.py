"""Helpers for building small test inputs and comparing results."""

import importlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatledger import schemas
from heatledger.defaults import EMISSION_FACTORS

METER = "urn:ngsd-ld:prod:energia"
SENSOR = "urn:ngsd-ld:viv01:vent"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading(
    entity: str, time: str | datetime, building: str = "b0", **values
) -> dict:
    """Build a telemetry row. Accepts the measure aliases biomass, gas, temp, rh and co2."""
    time = utc(time) if isinstance(time, str) else time
    columns = schemas.COUNTERS | schemas.GAUGES
    row = {
        "edificio_id": building,
        "entity_id": entity,
        "time_index": time,
        "received_at": time,
    }
    return row | {columns.get(name, name): value for name, value in values.items()}


def building(edificio_id: str = "b0", **settings) -> dict:
    """Return a row of default building parameters, overridden by ``settings``."""
    return {
        "edificio_id": edificio_id,
        "meter_entity": METER,
        "biomass_col": schemas.BIOMASS,
        "gas_col": schemas.GAS,
        "area_m2": 2920.4,
        "baseline_kwh_m2": 84.0,
        "refill_date": date(2022, 4, 6),
        "silo_capacity_kg": 9760.0,
        "fuel_kwh_per_kg": 4.196,
        **dict(
            zip(
                schemas.COMFORT_LIMITS,
                (17, 26, 17, 26, 30, 62.5, 30, 55, 1200),
                strict=True,
            )
        ),
        "summer_after_doy": 79,
        "winter_from_doy": 265,
        "price_eur_kwh": 0.08,
        **EMISSION_FACTORS,
        **settings,
    }


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def telemetry(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return frame(spark, rows, schemas.TELEMETRY)


def make_params_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, rows or [building()], schemas.BUILDING_PARAMS)


def write_table(path: Path, rows: Iterable[Mapping | tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


@cache
def _connect_duckdb(data_dir: Path | None = None) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for path in data_dir.glob("*.parquet") if data_dir else ():
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    return _connect_duckdb(data_dir).cursor().sql(statement).to_arrow_table()


def get_reference_sql(query: Callable) -> str:
    """Return a built-in query's reference DuckDB SQL from its sibling ``_sql`` module."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper()
    )


def _to_naive_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return list(zip(*_to_naive_utc(result).to_pydict().values(), strict=True))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        numbers = [cell + 0.0 for cell in row if isinstance(cell, int | float)]
        exact_cells = [
            "#" if isinstance(cell, int | float) else repr(cell) for cell in row
        ]
        return exact_cells, [f"{number:.5e}" for number in numbers], numbers

    return sorted(rows, key=sort_key)


def _cells_equal(actual, expected, tolerance: float) -> bool:
    if not isinstance(actual, float) or expected is None:
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that a result has exactly the expected rows, in any order."""
    actual = _sort_rows(collect_rows(result))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            _cells_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows."""
    result = _to_naive_utc(result)
    expected = _to_naive_utc(expected)
    assert (
        result.schema == expected.schema
    ), f"got\n{result.schema}\nexpected\n{expected.schema}"
    # Drop exact matches with EXCEPT ALL so only the remaining rows need a cell-by-cell comparison.
    connection = _connect_duckdb().cursor()
    connection.register("result", result)
    connection.register("expected", expected)
    extra_rows = connection.sql("FROM result EXCEPT ALL FROM expected").to_arrow_table()
    missing_rows = connection.sql(
        "FROM expected EXCEPT ALL FROM result"
    ).to_arrow_table()
    assert_rows(extra_rows, collect_rows(missing_rows))


@contextmanager
def running_ahead(tasks: Mapping[object, Callable]) -> Iterator[dict[object, Future]]:
    """Run tasks in a thread pool, since a single small Spark job leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {key: pool.submit(task) for key, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, *names: str) -> list[tuple]:
    """Return the named parameters' values for each selected test using the requesting fixture."""
    return [
        tuple(item.callspec.params[name] for name in names)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
