"""Resolve recompute requests into (building, KPI) slices and the date ranges they cover."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.functions.periods import TRAILING_YEAR_DAYS_BACK
from heatledger.operators.lookups import attach_building_params
from heatledger.schemas import DISCOMFORT_HOURS, SILO_AUTONOMY, BUILDING_KPI_KEY


def requested_slices(
    requests: DataFrame, params: DataFrame, *kpi_ids: str
) -> DataFrame:
    """Deduplicate requests by building and KPI, keeping the latest ``as_of``.

    Requests for unknown buildings, or with no exact match in ``kpi_ids``, are ignored.
    """
    return (
        requests.filter(F.col("kpi_id").isin(*kpi_ids))
        .groupBy(*BUILDING_KPI_KEY)
        .agg(*named_exprs(as_of="max(as_of)"))
        .join(params, "edificio_id", "left_semi")
    )


def with_periods(slices: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, the date range of each slice's input readings.

    Depending on the KPI, this is the time since the refill, the week before ``as_of``, or the
    trailing year.
    """
    start, end = (
        f"date_sub(trunc(as_of, 'month'), {days})" for days in TRAILING_YEAR_DAYS_BACK
    )
    when_silo = f"WHEN '{SILO_AUTONOMY}' THEN"
    when_comfort = f"WHEN '{DISCOMFORT_HOURS}' THEN"
    return attach_building_params(slices, params, "refill_date").selectExpr(
        *slices.columns,
        f"CASE kpi_id {when_silo} refill_date {when_comfort} as_of - 7 ELSE {start} END AS first_day",
        f"CASE kpi_id {when_silo} DATE '{date.max}' {when_comfort} as_of ELSE {end} END AS last_day",
    )
