"""Upserts from settings files into the parameter table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatledger.functions.columns import named_exprs


def apply_latest_settings(
    params: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert the non-null ``columns`` of each building's latest settings file into ``params``.

    ``files`` holds valid files with typed settings. Ties on ``saved_at`` go to the highest ID.
    ``outcome`` records whether a building was 'inserted', 'updated' or 'kept', and ``config_id``
    identifies the file that was applied.
    """
    latest_files = files.groupBy("edificio_id").agg(
        *named_exprs(file=f"max(struct(saved_at, config_id, {', '.join(columns)}))")
    )
    merge_exprs = (
        f"coalesce(file.{name}, {name}) AS {name}" if name in columns else name
        for name in params.columns
    )
    return (
        params.selectExpr("*", "true AS is_stored")
        .join(latest_files, "edificio_id", "full")
        .selectExpr(
            *merge_exprs,
            """CASE WHEN is_stored IS NULL THEN 'inserted'
                    WHEN file IS NULL THEN 'kept'
                    ELSE 'updated' END AS outcome""",
            "file.config_id AS config_id",
        )
    )
