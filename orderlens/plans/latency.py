"""Click-to-order and click-to-ship delay histograms as queries.

``click_latency_histogram`` runs on the raw exports with half-even rounding;
``click_to_order_histogram`` and ``click_to_ship_histogram`` run on the
curated tables with SQL-style rounding (ties away from zero). All three share
one weighted band join (see :mod:`orderlens.operators.latency`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from orderlens.functions.timecols import iso_week_number, iso_week_start, iso_week_year
from orderlens.operators.latency import (band_join, clicks_followed_within, count_lags, latency_histogram,
                                        series_side_by_side, weighted_targets)
from orderlens.plans.curated import curate_clicks, curate_deliveries, curate_order_lines
from orderlens.sources.tables import read_raw


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_raw(spark, data_dir, "click_log"), read_raw(spark, data_dir, "order_lines"),
            read_raw(spark, data_dir, "deliveries"))


def _curated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    clicks, lines, packages = _raw(spark, data_dir)
    return curate_clicks(clicks), curate_order_lines(lines), curate_deliveries(packages)


def click_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click-to-order and click-to-ship histograms over the raw join, ties to even."""
    return latency_histogram(*_raw(spark, data_dir), rounding="half_even")


def click_to_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click-to-order histogram over the curated tables, ties away from zero."""
    h = latency_histogram(*_curated(spark, data_dir), rounding="half_away", series=("order",))
    return h.select("hours", "n")


def click_to_ship_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click-to-ship histogram over the curated tables, ties away from zero."""
    h = latency_histogram(*_curated(spark, data_dir), rounding="half_away", series=("ship",))
    return h.select("hours", "n")


def latency_series_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw-join delay histograms side by side per hour, zero-filled."""
    return series_side_by_side(click_latency_histogram(spark, data_dir),
                               {"order": "click_to_order", "ship": "click_to_ship"})


def click_latency_by_week_of(clicks: DataFrame, lines: DataFrame, packages: DataFrame,
                             rounding: str = "half_even", max_hours: int = 24, series: str = "order") -> DataFrame:
    """One delay histogram split by the ISO week of its target time.

    Same pairs and weights as :func:`latency_histogram`'s ``series`` (every
    click with every line of its user and SKU and every package of that
    line's order); each pair is counted in the week of its order time
    (``series='order'``) or ship-out time (``series='ship'``), so summing
    over weeks gives the season-wide histogram back.
    """
    targets = weighted_targets(lines, packages, (series,))
    pairs = band_join(clicks, targets, -0.5, max_hours + 0.5, keep_target_time=True)
    week = (iso_week_start("t").alias("week_start"), iso_week_year("t").alias("iso_year"),
            iso_week_number("t").alias("iso_week"))
    return count_lags(pairs, rounding, max_hours, by=week).drop("series")


def click_latency_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click-to-order histogram per ISO week of the order, raw tables, ties to even."""
    return click_latency_by_week_of(*_raw(spark, data_dir))


def click_to_ship_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly click-to-ship histogram per ISO week of the ship-out, raw tables, ties to even."""
    return click_latency_by_week_of(*_raw(spark, data_dir), series="ship")


def click_conversion_by_day_of(clicks: DataFrame, lines: DataFrame, within_hours: float = 24.0,
                               placeholder: str = "-") -> DataFrame:
    """Per click date: signed-in clicks and those followed by an order of the SKU within the window."""
    signed_in = clicks.where(F.col("user_id").isNotNull() & (F.col("user_id") != placeholder)
                             & F.col("sku_id").isNotNull() & F.col("request_time").isNotNull())
    times = lines.select("user_id", "sku_id", F.col("order_time").alias("t"))
    converted = clicks_followed_within(signed_in, times, within_hours)
    day = F.to_date("request_time").alias("date")
    total = signed_in.groupBy(day).agg(F.count(F.lit(1)).alias("clicks"))
    conv = converted.groupBy(day).agg(F.count(F.lit(1)).alias("converted"))
    out = total.join(conv, "date", "left")
    return out.select("date", "clicks", F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
                      (F.coalesce("converted", F.lit(0)) / F.col("clicks")).alias("conversion_rate"))


def click_conversion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of signed-in raw clicks per day followed by an order of that SKU by that user within 24 hours."""
    clicks, lines, _ = _raw(spark, data_dir)
    return click_conversion_by_day_of(clicks, lines)
