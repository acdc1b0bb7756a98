"""Click-to-order and click-to-ship delay histograms.

Every click pairs with every order line of the same (user, SKU) and every
package of that line's order; nothing is attributed. The join is written so
that it scales:

* Lines are joined to packages once, and the result is collapsed to weighted
  targets ``(series, user_id, sku_id, t, weight)`` where ``t`` is the order
  time or the ship-out time. A target's weight is the number of (line,
  package) rows it stands for, so repeated rows multiply exactly as a plain
  three-way join would, without materialising the fan-out.
* Only delays that can round into 0..24 hours matter, so the click join is a
  band join. Targets are copied into the fixed-width time buckets their band
  reaches and joined on ``(user_id, sku_id, bucket)``. The bucket splits a
  hot (user, SKU) pair across many tasks, and each click is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timecols import MICROS_PER_HOUR, elapsed_micros, rounded_hours, wall_clock_micros
from orderlens.operators.charts import aligned_series



def weighted_targets(lines: DataFrame, packages: DataFrame,
                     series: tuple[str, ...] = ("order", "ship")) -> DataFrame:
    """Collapse the line x package join into weighted (user, SKU, time) targets.

    ``lines`` needs order_id, user_id, sku_id, order_time; ``packages`` needs
    order_id, ship_out_time. Inner join: orders without packages contribute
    to neither series. A NULL time drops only that series' target.
    """
    # Repeated rows are collapsed into counts on each side first (map-side
    # partial aggregation), so a large group of copies never reaches the join.
    lw = (lines.groupBy("order_id", "user_id", "sku_id", "order_time").agg(F.count(F.lit(1)).alias("_nl")))
    pw = (packages.groupBy("order_id", "ship_out_time").agg(F.count(F.lit(1)).alias("_np")))
    lp = lw.join(pw, "order_id").withColumn("_w", F.col("_nl") * F.col("_np"))
    times = {"order": F.col("order_time"), "ship": F.col("ship_out_time")}
    per_series = F.array(*[F.struct(F.lit(s).alias("series"), times[s].alias("t")) for s in series])
    return (lp.select("user_id", "sku_id", "_w", F.explode(per_series).alias("_s"))
            .select("user_id", "sku_id", "_s.series", "_s.t", "_w")
            .where(F.col("t").isNotNull() & F.col("user_id").isNotNull() & F.col("sku_id").isNotNull())
            .groupBy("series", "user_id", "sku_id", "t")
            .agg(F.sum("_w").alias("weight")))


def _micros(ts) -> Column:
    return wall_clock_micros(ts)


def _floor_div(x: F.Column, d: int) -> F.Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def bucket_targets(targets: DataFrame, low_hours: float = -0.5, high_hours: float = 24.5,
                   bucket_hours: float = 48.0) -> DataFrame:
    """Copy each target into every click time bucket its band [t - high, t - low] reaches.

    Adds ``bucket`` and ``t_micros``, the target's time as a number, so that pairs only subtract.
    """
    if bucket_hours < high_hours - low_hours:
        raise ValueError("bucket_hours must be at least the band width")
    bucket_us = int(round(bucket_hours * MICROS_PER_HOUR))
    lo_us, hi_us = int(round(low_hours * MICROS_PER_HOUR)), int(round(high_hours * MICROS_PER_HOUR))
    first = _floor_div(F.col("t_micros") - F.lit(hi_us), bucket_us)
    last = _floor_div(F.col("t_micros") - F.lit(lo_us), bucket_us)
    return targets.withColumn("t_micros", _micros(F.col("t"))).withColumn("bucket", F.explode(F.sequence(first, last)))


def join_bucketed(clicks: DataFrame, bucketed: DataFrame, low_hours: float = -0.5, high_hours: float = 24.5,
                  bucket_hours: float = 48.0, keep_target_time: bool = False) -> DataFrame:
    """Clicks joined to bucketed targets on (user_id, sku_id, bucket), exact band test applied.

    With ``keep_target_time`` each pair also carries the target time ``t``.
    """
    bucket_us = int(round(bucket_hours * MICROS_PER_HOUR))
    lo_us, hi_us = int(round(low_hours * MICROS_PER_HOUR)), int(round(high_hours * MICROS_PER_HOUR))
    c = (clicks.select("user_id", "sku_id", "request_time")
         .where(F.col("user_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("request_time").isNotNull())
         .select("user_id", "sku_id", _micros(F.col("request_time")).alias("click_micros"))
         .withColumn("bucket", _floor_div(F.col("click_micros"), bucket_us)))
    lag = F.col("t_micros") - F.col("click_micros")
    joined = c.join(bucketed, ["user_id", "sku_id", "bucket"])
    kept = ["t"] if keep_target_time else []
    return (joined.select("series", *kept, lag.alias("lag_micros"), "weight")
            .where(F.col("lag_micros").between(lo_us, hi_us)))


def band_join(clicks: DataFrame, targets: DataFrame, low_hours: float = -0.5, high_hours: float = 24.5,
              bucket_hours: float = 48.0, keep_target_time: bool = False) -> DataFrame:
    """Pairs of clicks and targets with ``t - request_time`` in [low, high] hours.

    Clicks fall into bucket ``floor(micros_since_epoch / bucket)``; each
    target is copied into every bucket its band can reach (one or two when
    ``bucket_hours`` is at least the band width), then an equi-join on
    (user_id, sku_id, bucket) plus the exact band test yields each pair once.
    Bucket arithmetic is in integer microseconds, so edges are exact.
    Returns series, lag_micros and weight per pair, and the target time
    ``t`` with ``keep_target_time``.
    """
    bucketed = bucket_targets(targets, low_hours, high_hours, bucket_hours)
    return join_bucketed(clicks, bucketed, low_hours, high_hours, bucket_hours, keep_target_time)


def clicks_followed_within(clicks: DataFrame, times: DataFrame, within_hours: float = 24.0,
                           bucket_hours: float = 48.0) -> DataFrame:
    """Clicks having a (user_id, sku_id, t) row with t in [request_time, request_time + within].

    A left semi band join: each click row is kept at most once (repeated
    click rows stay repeated), matched through the same time buckets as
    :func:`band_join`, so no click is paired with every later order.
    """
    targets = times.select("user_id", "sku_id", "t").where(F.col("t").isNotNull()).distinct()
    bucketed = bucket_targets(targets.withColumn("series", F.lit("any")).withColumn("weight", F.lit(1)),
                              0.0, within_hours, bucket_hours).select("user_id", "sku_id", "bucket", "t")
    bucket_us = int(round(bucket_hours * MICROS_PER_HOUR))
    hi_us = int(round(within_hours * MICROS_PER_HOUR))
    c = clicks.withColumn("_bucket", _floor_div(_micros(F.col("request_time")), bucket_us))
    b = bucketed.select(F.col("user_id").alias("_u"), F.col("sku_id").alias("_s"),
                        F.col("bucket").alias("_b"), F.col("t").alias("_t"))
    lag = elapsed_micros(F.col("request_time"), F.col("_t"))
    cond = ((c["user_id"] == b["_u"]) & (c["sku_id"] == b["_s"]) & (c["_bucket"] == b["_b"])
            & lag.between(0, hi_us))
    return c.join(b, cond, "left_semi").drop("_bucket")


def count_lags(pairs: DataFrame, rounding: str, max_hours: int, by: tuple[str | Column, ...] = ()) -> DataFrame:
    """Histogram of band-join pairs: series, rounded hours in 0..max_hours, weighted n.

    ``by`` adds grouping columns (names or named expressions over the pair
    columns) between series and hours.
    """
    hours = rounded_hours(F.col("lag_micros") / F.lit(MICROS_PER_HOUR), rounding)
    counted = pairs.select("series", *by, hours.alias("hours"), "weight")
    keys = counted.columns[:-1]
    return (counted.where(F.col("hours").between(0, max_hours))
            .groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("n")))


def latency_histogram(clicks: DataFrame, lines: DataFrame, packages: DataFrame,
                      rounding: str = "half_even", series: tuple[str, ...] = ("order", "ship"),
                      max_hours: int = 24, bucket_hours: float = 48.0) -> DataFrame:
    """Counts of (click, line, package) rows per series and rounded delay hour.

    Delays are exact elapsed hours from the click to the order or ship-out
    time, rounded with ``rounding`` ('half_even' or 'half_away') and kept
    when the rounded value lies in 0..max_hours. Returns series, hours, n.
    """
    targets = weighted_targets(lines, packages, series)
    pairs = band_join(clicks, targets, -0.5, max_hours + 0.5, bucket_hours)
    return count_lags(pairs, rounding, max_hours)


def series_side_by_side(histogram: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row per hour with one count column per series, zero-filled.

    ``names`` maps series values to output column names, in output order.
    """
    wide = aligned_series(histogram, "hours", "series", "n", list(names))
    return wide.select("hours", *[F.col(s).cast("bigint").alias(out) for s, out in names.items()])
