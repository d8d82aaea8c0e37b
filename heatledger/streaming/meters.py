"""Streaming jobs over heat meter readings: silo stock and month-to-date savings.

Each micro-batch appends counter min/max values to a table partitioned by month, from which the
results are derived. Spark's state store is not used. Settings are read once, at stream startup.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.periods import day_start, utc_day, utc_month
from heatledger.operators.counters import use_from_extremes
from heatledger.operators.filters import heat_meters
from heatledger.operators.savings import ledger_from_use, monthly_kpi_rows
from heatledger.operators.silo import stock_from_use
from heatledger.schemas import (
    BUILDING_PARAMS,
    COUNTERS,
    DATE,
    DEVICE_KEY,
    DOUBLE,
    KPI_EDI,
    SILO_SETTINGS,
    STRING,
    extend_schema,
    build_schema,
)
from heatledger.session import checkpointed, run_concurrently
from heatledger.sources.inputs import read_validated_params, read_month_profiles
from heatledger.sources.tables import Layout, BatchMarker, VersionedTable
from heatledger.streaming.feed import ParquetStreamSource
from heatledger.streaming.summaries import DEVICE_EXTREMES, SummaryTable

_SILO_COLUMNS = ("edificio_id", "meter_entity", *SILO_SETTINGS)
_BUILDING_MONTH = build_schema(edificio_id=STRING, month_start=DATE)

_SILO_PARAMS_LAYOUT = Layout(
    build_schema(**{name: BUILDING_PARAMS[name].dataType for name in _SILO_COLUMNS})
)
_MONTHLY_USE_LAYOUT = Layout.by_month(
    extend_schema(_BUILDING_MONTH, biomass_kwh=DOUBLE), "month_start"
)
_STOCK_LAYOUT = Layout.by_month(
    extend_schema(
        _BUILDING_MONTH, day=DATE, remaining_kwh=DOUBLE, remaining_pct=DOUBLE
    ),
    "day",
)


def _make_counter_selector(
    period: Callable[[str], Column],
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.select(
        *DEVICE_KEY, period("time_index").alias("day"), *COUNTERS.values()
    )


def _append_counter_batch(
    extremes: SummaryTable, batch: DataFrame, marker: BatchMarker, settings: DataFrame
) -> DataFrame:
    """Add a micro-batch to the summary table and return the affected heat meters and periods."""
    device_periods = batch.select(*DEVICE_KEY, "day").distinct()
    affected_keys, _ = run_concurrently(
        extremes.spark,
        lambda: checkpointed(
            device_periods.join(heat_meters(settings), list(DEVICE_KEY), "left_semi")
        ),
        lambda: extremes.add(batch, marker),
    )
    return affected_keys


class _SiloStockTables:
    """Maintains the daily silo stock table and the intermediate tables it is derived from."""

    def __init__(self, output: str, settings: DataFrame):
        spark = settings.sparkSession
        self.silos = settings.select(*_SILO_COLUMNS).filter("refill_date IS NOT NULL")
        self.stock = VersionedTable(spark, f"{output}/silo_stock", _STOCK_LAYOUT)
        self.days = SummaryTable(spark, f"{output}/device_days", DEVICE_EXTREMES)
        self.monthly_use = VersionedTable(
            spark, f"{output}/monthly_use", _MONTHLY_USE_LAYOUT
        )
        self.applied = VersionedTable(
            spark, f"{output}/applied_settings", _SILO_PARAMS_LAYOUT
        )

    def take_in_settings(self) -> None:
        """Recompute stock for buildings whose settings changed since they were last applied."""
        applied = self.applied.read()
        changed = checkpointed(
            applied.subtract(self.silos).union(self.silos.subtract(applied))
        )
        if changed.isEmpty():
            return
        if self.days.version:
            # NaN sentinel rows match no settings, forcing a recompute if this run is interrupted.
            self.applied.append(
                changed.withColumn("silo_capacity_kg", F.lit(float("nan")))
            )
            self._redo(changed.withColumnRenamed("refill_date", "day"))
        self.applied.overwrite(self.silos)

    def take_in_readings(self, batch: DataFrame, marker: BatchMarker) -> None:
        affected_keys = _append_counter_batch(self.days, batch, marker, self.silos)
        self._redo(
            affected_keys.join(self.silos, "edificio_id").filter("day >= refill_date")
        )

    def _redo(self, changes: DataFrame) -> None:
        """Recompute each building's stock from the month of its earliest changed ``day`` onwards."""
        start_months = changes.groupBy("edificio_id").agg(
            *named_exprs(since="trunc(min(day), 'month')")
        )
        affected_buildings = checkpointed(start_months)
        (first_month,) = affected_buildings.agg(F.min("since")).first()
        if first_month is None or not (months := self.days.months(first_month)):
            return
        meters = heat_meters(self.silos).join(
            affected_buildings, "edificio_id", "left_semi"
        )
        daily_use = use_from_extremes(self.days.rows_for(meters, months)).join(
            affected_buildings, "edificio_id"
        )
        # Each prior month contributes to the running total as one row, dated on its last day.
        prior_use = (
            self.monthly_use.read()
            .join(affected_buildings, "edificio_id")
            .filter("month_start < since")
        )
        consumption = daily_use.filter("day >= since").unionByName(
            prior_use.withColumn("day", F.last_day("month_start")),
            allowMissingColumns=True,
        )
        stock = stock_from_use(consumption, self.silos).filter("day >= since")
        stock = checkpointed(stock.withColumn("month_start", F.trunc("day", "month")))
        monthly_use = stock.groupBy(*_BUILDING_MONTH.names).agg(
            *named_exprs(biomass_kwh="sum(biomass_kwh)")
        )

        stale_keys = affected_buildings.withColumn(
            "month_start", F.explode(F.lit(months).cast("array<date>"))
        )
        stale_keys = stale_keys.filter("month_start >= since").drop("since")
        run_concurrently(
            stock.sparkSession,
            lambda: self.stock.replace(stock, stale_keys, months),
            lambda: self.monthly_use.replace(monthly_use, stale_keys, months),
        )


def track_silo_stock(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain each silo's daily stock since its refill date in ``<output>/silo_stock``.

    A reading that changes a day's consumption also lowers the stock on all later days, so its
    building is recomputed from that month onwards. At startup, buildings whose meter, silo or
    refill date was added, changed or cleared are also recomputed. Returns the stock in kWh and as
    a percentage.
    """
    source = ParquetStreamSource(spark, telemetry)
    tables = _SiloStockTables(output, read_validated_params(spark, params))
    tables.take_in_settings()
    source.run(
        "silo stock",
        tables.take_in_readings,
        output,
        every,
        _make_counter_selector(utc_day),
    )
    return tables.stock.read().drop("month_start")


def track_monthly_savings(
    spark: SparkSession,
    *,
    telemetry: str,
    params: str,
    output: str,
    profiles: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly KPI_19 and KPI_20 values in ``<output>/kpi_edi``.

    The current month is compared with its full-month baseline, so its savings decrease as the
    month progresses. Returns the KPI table.
    """
    settings = read_validated_params(spark, params)
    weights = read_month_profiles(spark, profiles)
    extremes = SummaryTable(spark, f"{output}/device_months", DEVICE_EXTREMES)
    kpi_table = VersionedTable(
        spark, f"{output}/kpi_edi", Layout.by_month(KPI_EDI, "time")
    )

    def upsert(batch: DataFrame, marker: BatchMarker) -> None:
        affected_keys = _append_counter_batch(extremes, batch, marker, settings)
        months = extremes.partitions_of(affected_keys)
        monthly_use = use_from_extremes(extremes.rows_for(affected_keys, months))
        ledger = ledger_from_use(
            monthly_use.withColumnRenamed("day", "month_start"), settings, weights
        )
        upsert_keys = affected_keys.select(
            "edificio_id", day_start("day").alias("time")
        )
        kpi_table.replace(monthly_kpi_rows(ledger), upsert_keys, months)

    ParquetStreamSource(spark, telemetry).run(
        "savings by month", upsert, output, every, _make_counter_selector(utc_month)
    )
    return kpi_table.read()
