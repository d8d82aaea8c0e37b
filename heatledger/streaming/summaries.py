"""Incremental aggregates of readings that support arbitrarily late data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from heatledger.functions.columns import named_exprs
from heatledger.schemas import (
    COUNTERS,
    DATE,
    DOUBLE,
    GAUGES,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from heatledger.sources.tables import Layout, BatchMarker, VersionedTable

# Compact a month partition once it has more than this many appended batches.
MAX_PIECES = 24


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged: count, sum, min or max of an expression."""

    function: str
    of: str
    kind: DataType = DOUBLE


@dataclass(frozen=True)
class SummarySpec:
    """The grouping keys and aggregates that define a summary."""

    keys: dict[str, DataType]
    figures: dict[str, MergeableAggregate]

    @property
    def schema(self) -> StructType:
        return build_schema(
            **self.keys, **{name: agg.kind for name, agg in self.figures.items()}
        )

    def of(self, readings: DataFrame) -> DataFrame:
        """Aggregate readings by key. The input must contain the key columns."""
        agg_exprs = {
            name: f"{agg.function}({agg.of})" for name, agg in self.figures.items()
        }
        return readings.groupBy(*self.keys).agg(*named_exprs(**agg_exprs))

    def combined(self, partials: DataFrame) -> DataFrame:
        """Merge the partial aggregates of several batches into one row per key."""
        agg_exprs = {
            name: f"{'sum' if agg.function == 'count' else agg.function}({name})"
            for name, agg in self.figures.items()
        }
        return partials.groupBy(*self.keys).agg(*named_exprs(**agg_exprs))


SENSOR_HOURS = SummarySpec(
    keys=dict(
        edificio_id=STRING, entity_id=STRING, v=STRING, day=DATE, hour_start=TIMESTAMP
    ),
    figures={
        "n_rows": MergeableAggregate("count", "*", LONG),
        **{
            f"{gauge}_sum": MergeableAggregate("sum", column)
            for gauge, column in GAUGES.items()
        },
        **{
            f"{gauge}_count": MergeableAggregate("count", column, LONG)
            for gauge, column in GAUGES.items()
        },
    },
)

# Each counter's min and max, and the timestamps of its first and last non-null values.
METER_DAYS = SummarySpec(
    keys=dict(edificio_id=STRING, day=DATE),
    figures={
        f"{name}_{agg_func}{suffix}": MergeableAggregate(
            agg_func, expression, data_type
        )
        for name, column in COUNTERS.items()
        for agg_func in ("min", "max")
        for suffix, expression, data_type in (
            ("", column, DOUBLE),
            ("_time", f"nvl2({column}, time_index, NULL)", TIMESTAMP),
        )
    },
)

# Counter min and max for every device, since any may later be configured as a building's meter.
# At monthly granularity, ``day`` is the first day of the month.
DEVICE_EXTREMES = SummarySpec(
    keys=dict(edificio_id=STRING, entity_id=STRING, day=DATE),
    figures={
        name: agg for name, agg in METER_DAYS.figures.items() if agg.kind == DOUBLE
    },
)


class SummaryTable(VersionedTable):
    """A summary partitioned by month. Each batch appends partial aggregates without rewrites."""

    def __init__(self, spark: SparkSession, location: str, summary: SummarySpec):
        super().__init__(spark, location, Layout.by_month(summary.schema, "day"))
        self._summary = summary

    def add(self, readings: DataFrame, mark: BatchMarker) -> None:
        """Aggregate and append readings, unless ``mark`` shows the batch was already applied."""
        self.append(self._summary.of(readings), mark)
        self.compact(MAX_PIECES, self._summary.combined)

    def rows_for(self, keys: DataFrame, months: Sequence[str]) -> DataFrame:
        """Return the fully merged aggregates for ``keys``, which must fall within ``months``."""
        partials = self.read(months).join(keys, keys.columns, "left_semi")
        is_compacted = set(months).isdisjoint(self.crowded_partitions())
        return partials if is_compacted else self._summary.combined(partials)
