"""Logistic regression model for each dwelling's next-day discomfort probability."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import named_exprs
from heatledger.schemas import DWELLING_KEY
from heatledger.session import checkpointed

# Signed hourly distance beyond the comfort limits; negative when within all of them. One unit is
# 2 degrees, 10 humidity points or 400 ppm. Clipping keeps fault codes from dominating.
_STRAIN = """least(1D, greatest(-1D,
    (temp_min - mean_temp) / 2, (mean_temp - temp_max) / 2,
    (rh_min - mean_rh) / 10, (mean_rh - rh_max) / 10,
    (mean_co2 - co2_max) / 400))"""

# (daily metric, lookback days): each feature is a rolling mean over the days before the target day.
_FEATURES = (
    ("bad_day", 1),
    ("share", 1),
    ("evening_share", 1),
    ("strain", 1),
    ("bad_day", 7),
    ("share", 7),
    ("strain", 7),
)


def build_risk_examples(hourly: DataFrame, threshold_pct: float) -> DataFrame:
    """Build ``features`` and a ``label`` for each day that follows an observed day.

    Features use earlier days only. The label is 1 if more than ``threshold_pct`` percent of the
    dwelling's sensor-hours violated a comfort limit.
    """
    window_spec = "PARTITION BY edificio_id, v ORDER BY day"
    feature_exprs = (
        f"avg({name}) OVER ({window_spec} RANGE {n_days - 1} PRECEDING)"
        for name, n_days in _FEATURES
    )
    label_expr = (
        f"max(bad_day) OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    )
    evening_expr = "avg(discomfort) FILTER (WHERE pmod(unix_seconds(hour_start), 86400) >= 18 * 3600)"
    return (
        hourly.groupBy(*DWELLING_KEY, "day")
        .agg(
            *named_exprs(
                bad_day=f"double(100 * sum(discomfort) > {float(threshold_pct)}D * count(*))",
                share="avg(discomfort)",
                evening_share=f"coalesce({evening_expr}, avg(discomfort))",
                strain=f"avg({_STRAIN})",
            )
        )
        .select(
            *DWELLING_KEY,
            "day",
            *named_exprs(
                label=label_expr, features=f"array({', '.join(feature_exprs)})"
            ),
        )
        .withColumns(
            {"day": F.date_add("day", 1), "features": array_to_vector("features")}
        )
    )


def predict_discomfort(
    hourly: DataFrame, learn_before: date, threshold_pct: float = 25
) -> DataFrame:
    """Train on days before ``learn_before`` and predict a daily ``probability`` from that date on.

    ``hourly`` is the output of `sensor_hours`. Every day that follows an observed day is scored,
    and ``uncomfortable`` is null until that day is also observed. With no training data, the
    probability falls back to the dwelling's fraction of uncomfortable days in the previous week.
    """
    examples = checkpointed(build_risk_examples(hourly, threshold_pct))
    training_df = examples.filter(F.col("day") < learn_before).filter(
        "label IS NOT NULL"
    )
    scoring_df = examples.filter(F.col("day") >= learn_before)
    if training_df.isEmpty():
        probability = vector_to_array("features")[_FEATURES.index(("bad_day", 7))]
    else:
        scoring_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        *DWELLING_KEY,
        "day",
        F.expr("label = 1 AS uncomfortable"),
        probability.alias("probability"),
    )
