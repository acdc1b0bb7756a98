"""Least-squares fits from distributed moments.

Every fit is one aggregation pass: executors reduce their rows to a few
sums (``regr_*`` and power sums), and the coefficients, standard errors and
fit statistics follow from those sums in a final projection over one or a
few rows. No row-level data reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.distributions import f_upper_p_col, t_quantile_col, t_two_sided_p, t_two_sided_p_col
from orderlens.session import staged


def simple_moments(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row: n, x mean, y mean, Sxx, Sxy, Syy over rows where both are non-NULL."""
    return df.agg(F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("x_mean"),
                  F.regr_avgy(y, x).alias("y_mean"), F.regr_sxx(y, x).alias("sxx"),
                  F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"))


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def simple_ols(df: DataFrame, y: str, x: str, x_term: str | None = None,
               intercept_term: str = "const", level: float = 0.95) -> DataFrame:
    """OLS of y on an intercept and x with classical inference.

    Returns rows term, estimate, std_error, t_value, p_value, ci_low, ci_high;
    errors use the residual variance SSE / (N - 2) and t with N - 2 df.
    """
    m = simple_moments(df, y, x)
    slope = _div(F.col("sxy"), F.col("sxx"))
    fit = m.select("*", slope.alias("b"))
    fit = fit.select("*", (F.col("y_mean") - F.col("b") * F.col("x_mean")).alias("a"),
                     _div(F.col("syy") - F.col("b") * F.col("sxy"), F.col("n") - 2).alias("s2"))
    se_b = F.sqrt(_div(F.col("s2"), F.col("sxx")))
    se_a = F.sqrt(F.col("s2") * (_div(F.lit(1.0), F.col("n")) + _div(F.col("x_mean") ** 2, F.col("sxx"))))
    rows = F.array(F.struct(F.lit(intercept_term).alias("term"), F.col("a").alias("estimate"),
                            se_a.alias("std_error")),
                   F.struct(F.lit(x_term or x).alias("term"), F.col("b").alias("estimate"),
                            se_b.alias("std_error")))
    out = fit.select(F.inline(rows), (F.col("n") - 2).alias("dof"))
    return _with_inference(out, level)


def _with_inference(coefs: DataFrame, level: float | None) -> DataFrame:
    """Add t, two-sided p and (optionally) a confidence interval; needs a dof column."""
    t = _div(F.col("estimate"), F.col("std_error"))
    out = coefs.select("*", t.alias("t_value"))
    out = out.select("*", t_two_sided_p_col(F.col("t_value"), F.col("dof")).alias("p_value"))
    if level is None:
        return out.drop("dof")
    q = t_quantile_col(F.lit((1 + level) / 2), F.col("dof"))
    out = out.select("*", q.alias("_q"))
    return out.select("term", "estimate", "std_error", "t_value", "p_value",
                      (F.col("estimate") - F.col("_q") * F.col("std_error")).alias("ci_low"),
                      (F.col("estimate") + F.col("_q") * F.col("std_error")).alias("ci_high"))


def fitted_simple(df: DataFrame, y: str, x: str) -> DataFrame:
    """df with the in-sample fitted value and residual of the simple OLS line.

    The coefficients enter as scalar subqueries, evaluated once.
    """
    m = simple_moments(df, y, x)
    slope = m.select(_div(F.col("sxy"), F.col("sxx"))).scalar()
    intercept = m.select(F.col("y_mean") - _div(F.col("sxy"), F.col("sxx")) * F.col("x_mean")).scalar()
    fitted = intercept + slope * F.col(x)
    return df.select(*df.columns, fitted.alias("fitted"), (F.col(y) - fitted).alias("residual"))


def residual_summary(fitted: DataFrame, n_params: int = 2, order_by: list[str] | None = None,
                     y: str | None = None) -> DataFrame:
    """Fit and residual statistics of a least-squares fit, one row.

    Needs ``residual`` and ``y`` columns. Durbin-Watson needs ``order_by``.
    """
    k = n_params
    e = F.col("residual")
    agg = fitted.agg(F.count(e).alias("n"), F.sum(e * e).alias("sse"), F.avg(e).alias("e_mean"),
                     F.var_pop(F.col(y)).alias("y_var"),
                     F.avg(e ** 2).alias("m2"), F.avg(e ** 3).alias("m3"), F.avg(e ** 4).alias("m4"))
    n, sse = F.col("n"), F.col("sse")
    sst = F.col("y_var") * n
    r2 = 1 - _div(sse, sst)
    ll = -n / 2 * (F.log(2 * math.pi * _div(sse, n)) + 1)
    skew = _div(F.col("m3"), F.col("m2") ** 1.5)
    kurt = _div(F.col("m4"), F.col("m2") ** 2)
    f_stat = _div((sst - sse) / (k - 1), _div(sse, n - k))
    out = agg.select(
        n.cast("bigint").alias("n_obs"), r2.alias("r_squared"),
        (1 - (1 - r2) * _div(n - 1, n - k)).alias("adj_r_squared"),
        f_stat.alias("f_statistic"),
        f_upper_p_col(f_stat, F.lit(k - 1), n - k).alias("f_pvalue"),
        ll.alias("log_likelihood"), (-2 * ll + 2 * k).alias("aic"), (-2 * ll + k * F.log(n)).alias("bic"),
        skew.alias("skew"), kurt.alias("kurtosis"),
        (n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)).alias("jarque_bera"), sse.alias("_sse"))
    if order_by:
        ssd = successive_difference_sum(fitted, "residual", order_by).scalar()
        out = out.select("*", _div(ssd, F.col("_sse")).alias("durbin_watson"))
    return out.drop("_sse")


def successive_difference_sum(df: DataFrame, value: str, order_by: list[str], partitions: int | None = None
                              ) -> DataFrame:
    """Sum of squared differences of successive values in a global order, one row ``_ssd``.

    Rows are range-partitioned on the ordering columns and sorted within
    each partition; each task sums the differences inside its range and
    reports its first and last value. The per-range rows (one per
    partition) are then stitched in range order, which adds the
    differences across range edges. No task holds more than its range.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(*order_by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
              .repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
              .select(F.spark_partition_id().alias("_pid"), "_v"))

    def per_range(batches):
        first = last = None
        total = 0.0
        pid = None
        for pdf in batches:
            if pdf.empty:
                continue
            v = pdf["_v"].to_numpy(dtype="float64")
            pid = int(pdf["_pid"].iloc[0])
            if last is not None:
                total += float((v[0] - last) ** 2)
            else:
                first = float(v[0])
            if len(v) > 1:
                d = v[1:] - v[:-1]
                total += float((d * d).sum())
            last = float(v[-1])
        if pid is not None:
            yield pd.DataFrame({"_pid": [pid], "_first": [first], "_last": [last], "_inner": [total]})

    edges = ranged.mapInPandas(per_range, "_pid int, _first double, _last double, _inner double")
    w = Window.orderBy("_pid")  # one row per range partition
    stitched = edges.select("_inner", (F.col("_first") - F.lag("_last").over(w)).alias("_gap"))
    return stitched.agg((F.sum("_inner") + F.coalesce(F.sum(F.col("_gap") ** 2), F.lit(0.0))).alias("_ssd"))


def two_sided_discontinuity(df: DataFrame, y: str, x: str, cutoff: float,
                            terms: tuple[str, str, str, str] = ("Intercept", "x_centered", "after_cutoff",
                                                                "x_after"),
                            level: float | None = None) -> DataFrame:
    """Sharp linear regression discontinuity: y on 1, x - c, [x >= c], (x - c)[x >= c].

    Equivalent to a line on each side of the cutoff with one pooled residual
    variance (SSE_0 + SSE_1) / (N - 4). Returns term, estimate, std_error,
    t_value, p_value, and a confidence interval if ``level`` is given.
    """
    side = (F.col(x) >= cutoff).cast("int")
    centred = df.select((F.col(x) - cutoff).alias("_xc"), F.col(y).alias("_y"), side.alias("_side"))
    per_side = (centred.groupBy("_side")
                .agg(F.regr_count("_y", "_xc").alias("n"), F.regr_avgx("_y", "_xc").alias("xm"),
                     F.regr_avgy("_y", "_xc").alias("ym"), F.regr_sxx("_y", "_xc").alias("sxx"),
                     F.regr_sxy("_y", "_xc").alias("sxy"), F.regr_syy("_y", "_xc").alias("syy")))
    s = per_side.select("*", _div(F.col("sxy"), F.col("sxx")).alias("b"))
    s = s.select("*", (F.col("ym") - F.col("b") * F.col("xm")).alias("a"),
                 (F.col("syy") - F.col("b") * F.col("sxy")).alias("sse"))
    both = s.agg(*[F.max(F.when(F.col("_side") == k, F.col(c))).alias(f"{c}{k}")
                   for c in ("n", "xm", "sxx", "a", "b", "sse") for k in (0, 1)])
    n = F.col("n0") + F.col("n1")
    s2 = _div(F.col("sse0") + F.col("sse1"), n - 4)

    def var_a(k: int) -> Column:
        return s2 * (_div(F.lit(1.0), F.col(f"n{k}")) + _div(F.col(f"xm{k}") ** 2, F.col(f"sxx{k}")))

    def var_b(k: int) -> Column:
        return _div(s2, F.col(f"sxx{k}"))
    rows = F.array(
        F.struct(F.lit(terms[0]).alias("term"), F.col("a0").alias("estimate"), F.sqrt(var_a(0)).alias("std_error")),
        F.struct(F.lit(terms[1]).alias("term"), F.col("b0").alias("estimate"), F.sqrt(var_b(0)).alias("std_error")),
        F.struct(F.lit(terms[2]).alias("term"), (F.col("a1") - F.col("a0")).alias("estimate"),
                 F.sqrt(var_a(0) + var_a(1)).alias("std_error")),
        F.struct(F.lit(terms[3]).alias("term"), (F.col("b1") - F.col("b0")).alias("estimate"),
                 F.sqrt(var_b(0) + var_b(1)).alias("std_error")))
    out = both.select(F.inline(rows), (n - 4).alias("dof"))
    return _with_inference(out, level)


def discontinuity_fitted(df: DataFrame, y: str, x: str, cutoff: float) -> DataFrame:
    """df with the discontinuity model's fitted value (its side's line at x)."""
    side = (F.col(x) >= cutoff).cast("int")
    per_side = (df.select((F.col(x) - cutoff).alias("_xc"), F.col(y).alias("_y"), side.alias("_side"))
                .groupBy("_side")
                .agg(F.regr_avgx("_y", "_xc").alias("xm"), F.regr_avgy("_y", "_xc").alias("ym"),
                     _div(F.regr_sxy("_y", "_xc"), F.regr_sxx("_y", "_xc")).alias("_b")))
    coef = per_side.select("_side", "_b", (F.col("ym") - F.col("_b") * F.col("xm")).alias("_a"))
    # At most two rows, one per side of the cutoff.
    out = df.withColumn("_side", side).join(F.broadcast(coef), "_side", "left")
    return out.select(*df.columns, (F.col("_a") + F.col("_b") * (F.col(x) - cutoff)).alias("fitted"))


def fixed_effects_slope(df: DataFrame, y: str, x: str, group: Column | str) -> DataFrame:
    """Slope of y on x with one absorbed factor, iid and clustered errors.

    Per-group centred moments are reduced first (one row per group level),
    then combined: b = sum Sxy_g / sum Sxx_g; iid error from
    SSE / (N - G - 1); error clustered on the group with the small-sample
    factor G / (G - 1) * (N - 1) / (N - 2). Returns vcov, estimate,
    std_error, t_value, p_value, groups, n_obs.
    """
    g = F.col(group) if isinstance(group, str) else group
    per_group = (df.select(g.alias("_g"), F.col(x).alias("_x"), F.col(y).alias("_y"))
                 .groupBy("_g")
                 .agg(F.regr_count("_y", "_x").alias("n"), F.regr_sxx("_y", "_x").alias("sxx"),
                      F.regr_sxy("_y", "_x").alias("sxy"), F.regr_syy("_y", "_x").alias("syy"))
                 .where("n > 0"))
    b = per_group.select(_div(F.sum("sxy"), F.sum("sxx"))).scalar()
    clus = per_group.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("G"), F.sum("sxx").alias("XX"),
                         F.sum("sxy").alias("XY"), F.sum("syy").alias("YY"), b.alias("b"),
                         F.sum((F.col("sxy") - b * F.col("sxx")) ** 2).alias("score_ss"))
    N, G = F.col("N"), F.col("G")
    sse = F.col("YY") - F.col("b") * F.col("XY")
    se_iid = F.sqrt(_div(_div(sse, N - G - 1), F.col("XX")))
    c = _div(G, G - 1) * _div(N - 1, N - 2)
    se_cl = _div(F.sqrt(c * F.col("score_ss")), F.col("XX"))
    rows = F.array(
        F.struct(F.lit("iid").alias("vcov"), se_iid.alias("std_error"), (N - G - 1).alias("dof")),
        F.struct(F.lit("clustered").alias("vcov"), se_cl.alias("std_error"), (G - 1).alias("dof")))
    out = clus.select("b", "N", "G", F.inline(rows))
    t = _div(F.col("b"), F.col("std_error"))
    return out.select("vcov", F.col("b").alias("estimate"), "std_error", t.alias("t_value"),
                      t_two_sided_p_col(t, F.col("dof")).alias("p_value"),
                      F.col("G").cast("bigint").alias("groups"), F.col("N").cast("bigint").alias("n_obs"))


def two_way_slope(df: DataFrame, y: str, x: str, unit: str, period: str) -> DataFrame:
    """Slope of y on x with one effect per unit and one per period, fitted jointly, and errors clustered on units.

    Rows are reduced to moments per unit and period. Taking out the unit means
    leaves normal equations in the period effects alone: one number per pair of
    periods reaches this process, whatever the number of units. One row:
    estimate, std_error, t_value, p_value, units, periods, n_obs; figures that
    the rows do not define are NULL.
    """
    spark = df.sparkSession
    cells = staged(df.groupBy(F.col(unit).alias("unit"), F.col(period).alias("period")).agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("x"), F.regr_avgy(y, x).alias("y"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy")).where("n > 0"), "effect-cells")
    per_unit = cells.groupBy("unit").agg(F.sum("n").alias("unit_n"), *((F.sum(F.col("n") * F.col(v)) / F.sum("n")).alias(f"unit_{v}") for v in "xy"))
    own = cells.join(per_unit, "unit")
    sides = own.groupBy("period").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * (F.col(v) - F.col(f"unit_{v}"))).alias(v) for v in "xy")).collect()
    place = {row["period"]: i for i, row in enumerate(sides)}
    normal = np.diag([float(row["n"]) for row in sides])
    other = cells.select("unit", F.col("period").alias("other"), F.col("n").alias("other_n"))
    shared = own.join(other, "unit").groupBy("period", "other").agg(F.sum(F.col("n") * F.col("other_n") / F.col("unit_n")).alias("weight"))
    for row in shared.toLocalIterator():
        normal[place[row["period"]], place[row["other"]]] -= row["weight"]
    # Effects are only defined up to a constant per group of linked periods; the residuals below are the same for all solutions.
    solved = np.linalg.lstsq(normal, np.array([[row["x"], row["y"]] for row in sides]).reshape(-1, 2), rcond=1e-10)[0]
    effects = spark.createDataFrame([(row["period"], *map(float, solved[i])) for i, row in enumerate(sides)],
                                    T.StructType([cells.schema["period"], T.StructField("period_x", T.DoubleType()), T.StructField("period_y", T.DoubleType())]))

    left = cells.join(F.broadcast(effects), "period")  # one row per period
    means = left.groupBy("unit").agg(*((F.sum(F.col("n") * (F.col(v) - F.col(f"period_{v}"))) / F.sum("n")).alias(f"unit_{v}") for v in "xy"))
    rest = {v: F.col(v) - F.col(f"period_{v}") - F.col(f"unit_{v}") for v in "xy"}
    scores = staged(left.join(means, "unit").groupBy("unit").agg(
        F.sum("n").alias("n"), F.sum(F.col("sxx") + F.col("n") * rest["x"] ** 2).alias("xx"),
        F.sum(F.col("sxy") + F.col("n") * rest["x"] * rest["y"]).alias("xy")), "effect-scores")
    units, n, xx, xy = scores.agg(F.count("*"), F.sum("n"), F.sum("xx"), F.sum("xy")).first()
    spread = df.agg(F.regr_sxx(y, x)).first()[0] or 0.0
    defined = n is not None and xx > 1e-12 * spread
    estimate = xy / xx if defined else None
    std_error = t_value = p_value = None
    if defined and units > 1 and n > len(sides) + 1:
        squares = scores.agg(F.sum((F.col("xy") - estimate * F.col("xx")) ** 2)).first()[0]
        std_error = math.sqrt(units / (units - 1) * (n - 1) / (n - len(sides) - 1) * squares) / xx
        if std_error:
            t_value = estimate / std_error
            p_value = t_two_sided_p(t_value, units - 1)
    return spark.createDataFrame([(estimate, std_error, t_value, p_value, units, len(sides), n or 0)], "estimate double, std_error double, "
                                 "t_value double, p_value double, units bigint, periods bigint, n_obs bigint")


def group_effects(df: DataFrame, y: str, x: str, group: Column | str) -> DataFrame:
    """Per level of an absorbed factor: rows, means of y and x, and its intercept.

    The common slope is the within estimator of :func:`fixed_effects_slope`
    (sum Sxy_g / sum Sxx_g, one scalar subquery over the per-group moments);
    a level's effect is mean(y)_g - b * mean(x)_g, the intercept its fitted
    line has. Returns group, n, y_mean, x_mean, effect.
    """
    g = F.col(group) if isinstance(group, str) else group
    per_group = (df.select(g.alias("group"), F.col(x).alias("_x"), F.col(y).alias("_y"))
                 .groupBy("group")
                 .agg(F.regr_count("_y", "_x").alias("n"), F.regr_avgy("_y", "_x").alias("y_mean"),
                      F.regr_avgx("_y", "_x").alias("x_mean"), F.regr_sxx("_y", "_x").alias("sxx"),
                      F.regr_sxy("_y", "_x").alias("sxy"))
                 .where("n > 0"))
    b = per_group.select(_div(F.sum("sxy"), F.sum("sxx"))).scalar()
    return per_group.select("group", "n", "y_mean", "x_mean", (F.col("y_mean") - b * F.col("x_mean")).alias("effect"))


def omnibus_statistic(n: int, skew: float, kurtosis: float) -> float | None:
    """D'Agostino and Pearson's K2 of normality, from the moments of n values; None below 8 values."""
    if n < 8 or skew is None or kurtosis is None:
        return None
    # Skewness, transformed to a standard normal value (D'Agostino 1970).
    scaled = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    spread = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (spread - 1)) - 1
    z_skew = math.asinh(scaled / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(w2) / 2)
    # Kurtosis likewise (Anscombe and Glynn 1983).
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / third * (2 / third + math.sqrt(1 + 4 / third ** 2))
    z_kurtosis = (1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))) / math.sqrt(2 / (9 * a))
    return float(z_skew ** 2 + z_kurtosis ** 2)


def condition_number(df: DataFrame, columns: list[str]) -> float | None:
    """Largest over smallest singular value of the columns, from the sums of their products; None if they are dependent."""
    sums = df.agg(*[F.sum(F.col(a) * F.col(b)).cast("double") for a in columns for b in columns]).first()
    if None in sums:
        return None
    values = np.linalg.eigvalsh(np.array(sums).reshape(len(columns), -1))
    return float(np.sqrt(values[-1] / values[0])) if values[0] > 1e-14 * values[-1] else None
