"""Convert computed values to the long-format result schema shared by all KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.periods import day_start
from heatledger.schemas import BUILDING_KPI_KEY


def tag_kpi(df: DataFrame, kpi_id: str, building: str | None = None) -> DataFrame:
    """Add the KPI id and, if given, the building id as literal columns."""
    tags = (
        {"kpi_id": kpi_id}
        if building is None
        else {"kpi_id": kpi_id, "edificio_id": building}
    )
    return df.withColumns({name: F.lit(tag) for name, tag in tags.items()})


def shape_kpi_rows(
    df: DataFrame,
    value_exprs: Sequence[str],
    period: str,
    label_format: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Project tagged rows to the result schema, mapping ``value_exprs`` to ``v_01``, ``v_02``, etc.

    ``time`` is the UTC start of the date column ``period``, and ``fecha`` is its formatted label.
    Values keep their full precision and are only downcast on write.
    """
    return df.select(
        *BUILDING_KPI_KEY,
        *keys,
        F.date_format(period, label_format).alias("fecha"),
        *(
            F.expr(f"{expr} AS v_{index:02}")
            for index, expr in enumerate(value_exprs, start=1)
        ),
        day_start(period).alias("time"),
    )


def portfolio_slices(params: DataFrame, *kpi_ids: str) -> DataFrame:
    """Return a (building, KPI) key for every building in ``params`` and every id in ``kpi_ids``."""
    return params.select("edificio_id", F.explode(F.lit(list(kpi_ids))).alias("kpi_id"))
