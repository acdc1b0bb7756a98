"""Tables behind charts: aligned series and binned scatter densities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scatter_density(df: DataFrame, x: str, y: str, x_width: float, y_width: float,
                    overlay: str | None = None) -> DataFrame:
    """Points per grid cell, keyed by each cell's lower edges, with an optional mean overlay."""
    xb = (F.floor(F.col(x) / x_width) * x_width).cast("double")
    yb = (F.floor(F.col(y) / y_width) * y_width).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    if overlay:
        aggs.append(F.avg(overlay).alias(f"mean_{overlay}"))
    return df.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(*aggs)


def aligned_series(df: DataFrame, x: str, series: str, value: str, names: list[str]) -> DataFrame:
    """One row per x with one zero-filled column per named series."""
    wide = df.groupBy(x).pivot(series, names).agg(F.sum(value))
    return wide.select(x, *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names])
