"""Delivery-time analyses: the order-to-arrival sample and its models.

The sample holds one row per package of fast-promise orders ('1', same or
next day) with delivery hours in (0, 72]. Four models are fitted on it: a
least-squares line on the order's time of day, a sharp discontinuity at
11:00, and the line's slope with weekday or day-of-month fixed effects.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timecols import day_name, day_of_month, elapsed_hours, time_of_day
from orderlens.operators.dedup import keep_largest
from orderlens.operators.regression import (condition_number, discontinuity_fitted, fitted_simple, fixed_effects_slope, group_effects,
                                            omnibus_statistic, residual_summary, simple_ols, two_sided_discontinuity,
                                            two_way_slope)
from orderlens.session import staged
from orderlens.sources.tables import read_raw

SAMPLE_COLUMNS = ["order_id", "package_id", "order_time", "delivery_time", "order_time_of_day"]
CUTOFF_HOUR = 11.0
MAX_DELIVERY_HOURS = 72.0
FAST_PROMISE = "1"


def _joined(lines: DataFrame, packages: DataFrame, promise: str) -> DataFrame:
    """Fast-promise orders (first line per order and time) joined to every package row."""
    # Only order_id and order_time of the first line are used, so the first
    # line per (order_id, order_time) reduces to the distinct pair.
    heads = lines.where(F.col("promise") == promise).select("order_id", "order_time").distinct()
    j = heads.join(packages.select("order_id", "package_id", "arr_time"), "order_id")
    return j.select("order_id", "package_id", "order_time",
                    elapsed_hours("order_time", "arr_time").alias("delivery_time"))


def _finish(j: DataFrame, max_hours: float) -> DataFrame:
    kept = j.where((F.col("delivery_time") > 0) & (F.col("delivery_time") <= max_hours))
    return kept.select(*SAMPLE_COLUMNS[:4], time_of_day("order_time").alias("order_time_of_day"))


def delivery_sample_of(lines: DataFrame, packages: DataFrame, last_delivery_only: bool = False,
                       promise: str = FAST_PROMISE, max_hours: float = MAX_DELIVERY_HOURS) -> DataFrame:
    """The order-to-arrival sample; optionally each order's last-arriving package only.

    With ``last_delivery_only`` the latest package (a missing arrival counts
    as latest) is chosen before the (0, max_hours] filter, so an order whose
    last package is late or missing drops out entirely.
    """
    j = _joined(lines, packages, promise)
    if last_delivery_only:
        j = keep_largest(j, ["order_id"], "delivery_time")
    return _finish(j, max_hours)


def design_of(sample: DataFrame, cutoff: float = CUTOFF_HOUR) -> DataFrame:
    """Sample rows with the centred time, the after-cutoff flag and their product."""
    xc = F.col("order_time_of_day") - cutoff
    after = (F.col("order_time_of_day") >= cutoff).cast("int")
    # x_after is written as 0.0 (never -0.0) before the cutoff.
    x_after = F.when(after == 1, xc).otherwise(F.lit(0.0))
    return sample.select("*", xc.alias("x_centered"), after.alias("after_cutoff"), x_after.alias("x_after"))


def promise_delivery_hours_of(lines: DataFrame, packages: DataFrame, max_hours: float = MAX_DELIVERY_HOURS
                              ) -> DataFrame:
    """Delivery hours per promise type of the order, before any sample filter.

    Each distinct (order_id, order_time, promise) of the lines is joined to
    every package row of its order (an order whose lines carry two promise
    values counts under both). Per non-NULL promise: orders, package rows
    with a known delivery time, their mean hours, and the share of those in
    (0, max_hours].
    """
    heads = (lines.where(F.col("promise").isNotNull())
             .select("order_id", "order_time", "promise").distinct())
    hours = elapsed_hours("order_time", "arr_time")
    j = heads.join(packages.select("order_id", "arr_time"), "order_id").select("order_id", "promise",
                                                                             hours.alias("h"))
    in_window = (F.col("h") > 0) & (F.col("h") <= max_hours)
    return (j.groupBy("promise")
            .agg(F.count_distinct("order_id").alias("orders"), F.count("h").alias("package_rows"),
                 F.avg("h").alias("mean_delivery_time"),
                 F.try_divide(F.count_if(in_window).cast("double"), F.count("h")).alias("share_within_window")))


def promise_delivery_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, package rows, mean delivery hours and the share within 72 hours per promise type."""
    return promise_delivery_hours_of(read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "deliveries"))


def _sample(spark: SparkSession, data_dir: str, last_only: bool = False) -> DataFrame:
    return delivery_sample_of(read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "deliveries"),
                              last_delivery_only=last_only)


def delivery_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per package of fast-promise orders, delivery hours in (0, 72]."""
    return _sample(spark, data_dir)


def delivery_sample_last_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample keeping only each order's last-arriving package before the filter."""
    return _sample(spark, data_dir, last_only=True)


def discontinuity_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows with the terms of an 11:00 discontinuity."""
    return design_of(_sample(spark, data_dir))


def delivery_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of delivery hours on order time of day, with inference."""
    return simple_ols(_sample(spark, data_dir), "delivery_time", "order_time_of_day")


def delivery_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and residual statistics of the delivery-time line."""
    fitted = fitted_simple(staged(_sample(spark, data_dir), "delivery-sample"), "delivery_time", "order_time_of_day")
    return residual_summary(fitted, 2, ["order_time", "order_id", "package_id"], y="delivery_time")


def delivery_discontinuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharp linear discontinuity of delivery hours at 11:00."""
    return two_sided_discontinuity(_sample(spark, data_dir), "delivery_time", "order_time_of_day", CUTOFF_HOUR)


def delivery_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fitted delivery hours of the discontinuity model."""
    f = discontinuity_fitted(_sample(spark, data_dir), "delivery_time", "order_time_of_day", CUTOFF_HOUR)
    return f.select("order_id", "package_id", "order_time_of_day", "delivery_time", "fitted")


def weekday_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope on order time of day with weekday fixed effects, iid and clustered errors."""
    return fixed_effects_slope(_sample(spark, data_dir), "delivery_time", "order_time_of_day",
                               day_name("order_time"))


def weekday_delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday of the order: sample rows, mean delivery hours, mean order time of day, and the
    weekday's intercept in the weekday fixed-effects model, the table behind a per-weekday fit plot."""
    e = group_effects(_sample(spark, data_dir), "delivery_time", "order_time_of_day", day_name("order_time"))
    return e.select(F.col("group").alias("weekday"), F.col("n").cast("bigint").alias("n"),
                    F.col("y_mean").alias("mean_delivery_time"), F.col("x_mean").alias("mean_order_time_of_day"),
                    F.col("effect").alias("fixed_effect"))


def day_of_month_delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the month of the order: sample rows, mean delivery hours, mean order time of day,
    and that day's intercept in the day-of-month fixed-effects model."""
    e = group_effects(_sample(spark, data_dir), "delivery_time", "order_time_of_day", day_of_month("order_time"))
    return e.select(F.col("group").cast("int").alias("day_of_month"), F.col("n").cast("bigint").alias("n"),
                    F.col("y_mean").alias("mean_delivery_time"), F.col("x_mean").alias("mean_order_time_of_day"),
                    F.col("effect").alias("fixed_effect"))


def day_of_month_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope on order time of day with day-of-month fixed effects, iid and clustered errors."""
    return fixed_effects_slope(_sample(spark, data_dir), "delivery_time", "order_time_of_day",
                               day_of_month("order_time"))


def user_date_effects_of(lines: DataFrame, packages: DataFrame) -> DataFrame:
    """Slope of delivery hours on order time of day for one and the same user, every date's own level taken out.

    A user is the buyer of the order's first fast-promise line. P-values below 1e-12 are 0.
    """
    buyers = (lines.where(F.col("promise") == FAST_PROMISE).groupBy("order_id", "order_time")
              .agg(F.min_by("user_id", "row_seq").alias("user_id")))
    sample = staged(delivery_sample_of(lines, packages).join(buyers, ["order_id", "order_time"])
                    .withColumn("date", F.to_date("order_time")), "delivery-sample")
    fit = two_way_slope(sample, "delivery_time", "order_time_of_day", "user_id", "date")
    return fit.select("estimate", "std_error", "t_value", F.when(F.col("p_value") < 1e-12, 0.0).otherwise(F.col("p_value")).alias("p_value"),
                      F.col("units").alias("users"), F.col("periods").alias("dates"), "n_obs")


def delivery_user_date_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope on order time of day with user and date effects, errors clustered on users."""
    return user_date_effects_of(read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "deliveries"))


def delivery_time_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the four delivery-time models in one table."""
    sample = staged(_sample(spark, data_dir), "delivery-sample")
    y, x = "delivery_time", "order_time_of_day"
    ols = simple_ols(sample, y, x).select(F.lit("ols").alias("model"), "term", "estimate", "std_error")
    rd = two_sided_discontinuity(sample, y, x, CUTOFF_HOUR) \
        .select(F.lit("discontinuity").alias("model"), "term", "estimate", "std_error")
    fe = []
    for model, group in (("weekday_fe", day_name("order_time")), ("day_of_month_fe", day_of_month("order_time"))):
        fe.append(fixed_effects_slope(sample, y, x, group).where("vcov = 'clustered'")
                  .select(F.lit(model).alias("model"), F.lit(x).alias("term"), "estimate", "std_error"))
    return ols.unionByName(rd).unionByName(fe[0]).unionByName(fe[1])


def delivery_scatter_density(spark: SparkSession, data_dir: str, x_width: float = 0.25,
                             y_width: float = 1.0) -> DataFrame:
    """Sample points per (time of day, delivery hours) cell with the mean fitted value."""
    from orderlens.operators.charts import scatter_density
    fitted = discontinuity_fitted(_sample(spark, data_dir), "delivery_time", "order_time_of_day", CUTOFF_HOUR)
    return scatter_density(fitted, "order_time_of_day", "delivery_time", x_width, y_width, "fitted")


def delivery_binned_means(spark: SparkSession, data_dir: str, width: float = 0.25) -> DataFrame:
    """Mean delivery hours and mean fitted value per order-time bin, the table behind a discontinuity plot.

    Bins are ``width`` hours wide and keyed by their lower edge; 11:00 is a
    bin edge, so every bin lies wholly on one side of the cutoff.
    """
    fitted = discontinuity_fitted(_sample(spark, data_dir), "delivery_time", "order_time_of_day", CUTOFF_HOUR)
    x_bin = (F.floor(F.col("order_time_of_day") / width) * width).cast("double")
    return (fitted.groupBy(x_bin.alias("x_bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("delivery_time").alias("mean_delivery_time"),
                 F.avg("fitted").alias("mean_fitted"))
            .select("x_bin", (F.col("x_bin") >= CUTOFF_HOUR).cast("int").alias("after_cutoff"), "n",
                    "mean_delivery_time", "mean_fitted"))


def model_report_of(sample: DataFrame) -> DataFrame:
    """Coefficients, fit statistics and residual tests of the line and the discontinuity model.

    One row per model, term and statistic; the term is empty for statistics
    of the whole model. P-values below 1e-12 are 0, and what the sample does
    not define is NULL. The sample is reduced to a few rows before anything
    reaches this process.
    """
    y, x = "delivery_time", "order_time_of_day"
    design = design_of(sample).withColumn("const", F.lit(1.0))
    line = fitted_simple(sample, y, x)
    jump = discontinuity_fitted(sample, y, x, CUTOFF_HOUR).withColumn("residual", F.col(y) - F.col("fitted"))
    models = [("ols", simple_ols(sample, y, x), line, ["const", x]),
              ("discontinuity", two_sided_discontinuity(sample, y, x, CUTOFF_HOUR, level=0.95), jump,
               ["const", "x_centered", "after_cutoff", "x_after"])]
    rows = []
    for model, coefficients, fitted, columns in models:
        terms = [r.asDict() for r in coefficients.collect()]
        rows += [(model, t["term"], name, value) for t in terms for name, value in t.items() if name != "term"]
        fit = residual_summary(fitted, len(columns), ["order_time", "order_id", "package_id", y], y=y).first().asDict()
        fit["omnibus"] = omnibus_statistic(fit["n_obs"], fit["skew"], fit["kurtosis"])
        for name in ("jarque_bera", "omnibus"):  # chi-square with 2 degrees of freedom
            fit[f"{name}_pvalue"] = None if fit[name] is None else math.exp(-fit[name] / 2)
        fit["condition_number"] = condition_number(design, columns)
        fitted_all = all(t["estimate"] is not None for t in terms)
        rows += [(model, "", name, value if fitted_all or name == "n_obs" else None) for name, value in fit.items()]

    def plain(name: str, value: float | None) -> float | None:
        if value is None or not math.isfinite(value):
            return None
        return 0.0 if name.endswith(("p_value", "pvalue")) and value < 1e-12 else float(value)

    return sample.sparkSession.createDataFrame([(m, t, name, plain(name, v)) for m, t, name, v in rows],
                                               "model string, term string, statistic string, value double")


def delivery_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full report of the delivery-time line and the 11:00 discontinuity model."""
    return model_report_of(staged(_sample(spark, data_dir), "delivery-sample"))
