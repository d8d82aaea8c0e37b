"""Day-ahead heat consumption forecasts for each building.

A single linear model is shared by all buildings. It predicts the relative deviation from each
building's recent baseline, so it generalises to buildings of any size and to unseen buildings.
Baselines are medians and deviations are clipped, which makes forecasts robust to counter resets.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.operators.counters import total_use
from heatledger.operators.series import spread_buildings
from heatledger.session import checkpointed

_FEATURES = (
    "yesterday",
    "fortnight",
    "portfolio_yesterday",
    *(f"double(weekday(day) = {weekday})" for weekday in range(1, 7)),
)


def _relative_deviation_sql(kwh_col: str) -> str:
    return f"greatest(-1D, least(1D, ({kwh_col} - level_kwh) / (level_kwh + 1)))"


def _build_lag_features(daily: DataFrame) -> DataFrame:
    """Build lag features, and the label if available, for each ``day`` after a metered day."""
    window_spec = "PARTITION BY edificio_id ORDER BY eve"

    def rolling_median_sql(n_days: int) -> str:
        # Cap the values so that faulty counter readings cannot cause overflow.
        return f"percentile(least(use_kwh, 1e15), 0.5) OVER ({window_spec} RANGE {n_days - 1} PRECEDING)"

    return (
        total_use(daily.withColumnRenamed("day", "eve"))
        .filter("use_kwh IS NOT NULL")
        .transform(spread_buildings)
        .selectExpr(
            "*",
            f"{rolling_median_sql(5)} AS level_kwh",
            f"{rolling_median_sql(14)} AS fortnight_kwh",
            f"max(use_kwh) OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS actual_kwh",
        )
        .selectExpr(
            "edificio_id",
            "date_add(eve, 1) AS day",
            "actual_kwh",
            "level_kwh",
            f"{_relative_deviation_sql('use_kwh')} AS yesterday",
            f"{_relative_deviation_sql('fortnight_kwh')} AS fortnight",
            f"nvl2(actual_kwh, {_relative_deviation_sql('actual_kwh')}, NULL) AS label",
        )
    )


def build_forecast_examples(daily: DataFrame) -> DataFrame:
    """Build ``features`` and a ``label`` for each day that follows a metered day.

    Features use earlier days only. The previous day's mean deviation from baseline across the
    portfolio serves as a proxy for the weather.
    """
    lag_features = checkpointed(_build_lag_features(daily))
    portfolio_means = lag_features.groupBy("day").agg(
        *named_exprs(portfolio_yesterday="avg(yesterday)")
    )
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    # Small enough to broadcast: one row per calendar day.
    return lag_features.join(F.broadcast(portfolio_means), "day").withColumn(
        "features", features
    )


def forecast_heat_use(daily: DataFrame, learn_before: date) -> DataFrame:
    """Train on days before ``learn_before`` and produce day-ahead forecasts from that date on.

    ``daily`` is the output of `daily_counter_use`. Every day that follows a metered day is
    forecast, and ``actual_kwh`` is null until that day is also metered. With no training data,
    the forecast falls back to the building's recent baseline.
    """
    examples = build_forecast_examples(daily)
    training_df = examples.filter(F.col("day") < learn_before).filter("abs(label) < 1")
    scoring_df = examples.filter(F.col("day") >= learn_before)
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training_df)
        predictions = model.transform(scoring_df)
    return predictions.selectExpr(
        "edificio_id",
        "day",
        "actual_kwh",
        "greatest(level_kwh + prediction * (level_kwh + 1), 0) AS predicted_kwh",
    )
