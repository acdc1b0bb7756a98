"""Delivery-time models against dense NumPy least squares on the same sample."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from orderlens.functions.distributions import f_upper_p, t_quantile, t_two_sided_p
from orderlens.operators.regression import omnibus_statistic, two_way_slope
from orderlens.plans import delivery

from .compare import spark_pdf
from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def sample(spark, model_dir):
    return spark_pdf(delivery.delivery_sample(spark, model_dir))


def _ols(X, y):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    s2 = resid @ resid / (n - k)
    cov = s2 * np.linalg.inv(X.T @ X)
    return beta, np.sqrt(np.diag(cov)), resid


def test_distribution_helpers_known_values():
    assert math.isclose(t_two_sided_p(2.0, 10), 0.0733880347707, rel_tol=1e-9)
    assert math.isclose(t_quantile(0.975, 10), 2.228138851986, rel_tol=1e-9)
    # F(2, d) has the closed form (1 + 2 f / d) ** (-d / 2).
    assert math.isclose(f_upper_p(3.0, 2, 20), 1.3 ** -10, rel_tol=1e-9)


def test_ols_matches_numpy(spark, model_dir, sample):
    x = sample["order_time_of_day"].to_numpy(float)
    y = sample["delivery_time"].to_numpy(float)
    X = np.column_stack([np.ones_like(x), x])
    beta, se, _ = _ols(X, y)
    got = spark_pdf(delivery.delivery_ols(spark, model_dir)).set_index("term")
    assert list(got.index) == ["const", "order_time_of_day"]
    for i, term in enumerate(got.index):
        assert math.isclose(got.loc[term, "estimate"], beta[i], rel_tol=1e-8)
        assert math.isclose(got.loc[term, "std_error"], se[i], rel_tol=1e-8)
        t = beta[i] / se[i]
        assert math.isclose(got.loc[term, "t_value"], t, rel_tol=1e-8)
        q = t_quantile(0.975, len(y) - 2)
        assert math.isclose(got.loc[term, "ci_low"], beta[i] - q * se[i], rel_tol=1e-8)


def test_ols_summary_matches_numpy(spark, model_dir, sample):
    s = sample.sort_values(["order_time", "order_id", "package_id"])
    x = s["order_time_of_day"].to_numpy(float)
    y = s["delivery_time"].to_numpy(float)
    X = np.column_stack([np.ones_like(x), x])
    beta, _, e = _ols(X, y)
    n = len(y)
    sse, sst = e @ e, ((y - y.mean()) ** 2).sum()
    r2 = 1 - sse / sst
    ll = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    m2, m3, m4 = (e ** 2).mean(), (e ** 3).mean(), (e ** 4).mean()
    skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2
    got = spark_pdf(delivery.delivery_ols_summary(spark, model_dir)).iloc[0]
    assert got["n_obs"] == n
    expect = {"r_squared": r2, "adj_r_squared": 1 - (1 - r2) * (n - 1) / (n - 2),
              "f_statistic": (sst - sse) / (sse / (n - 2)), "log_likelihood": ll, "aic": -2 * ll + 4,
              "bic": -2 * ll + 2 * math.log(n), "skew": skew, "kurtosis": kurt,
              "jarque_bera": n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4),
              "durbin_watson": (np.diff(e) ** 2).sum() / sse}
    for k, v in expect.items():
        assert math.isclose(got[k], v, rel_tol=1e-7), k


def test_discontinuity_matches_numpy(spark, model_dir, sample):
    x = sample["order_time_of_day"].to_numpy(float)
    y = sample["delivery_time"].to_numpy(float)
    xc = x - 11
    d = (x >= 11).astype(float)
    X = np.column_stack([np.ones_like(x), xc, d, xc * d])
    beta, se, _ = _ols(X, y)
    got = spark_pdf(delivery.delivery_discontinuity(spark, model_dir)).set_index("term")
    assert list(got.index) == ["Intercept", "x_centered", "after_cutoff", "x_after"]
    for i, term in enumerate(got.index):
        assert math.isclose(got.loc[term, "estimate"], beta[i], rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(got.loc[term, "std_error"], se[i], rel_tol=1e-7)
        assert math.isclose(got.loc[term, "p_value"], t_two_sided_p(beta[i] / se[i], len(y) - 4),
                            rel_tol=1e-6, abs_tol=1e-300)


@pytest.mark.parametrize("which", ["weekday", "day_of_month"])
def test_fixed_effects_match_dummy_regression(spark, model_dir, sample, which):
    x = sample["order_time_of_day"].to_numpy(float)
    y = sample["delivery_time"].to_numpy(float)
    ts = sample["order_time"]
    g = ts.dt.day_name() if which == "weekday" else ts.dt.day
    levels = sorted(g.unique())
    D = np.column_stack([(g == lv).to_numpy(float) for lv in levels])
    X = np.column_stack([x, D])
    beta, se, e = _ols(X, y)
    n, G = len(y), len(levels)
    fn = delivery.weekday_fixed_effects if which == "weekday" else delivery.day_of_month_fixed_effects
    got = spark_pdf(fn(spark, model_dir)).set_index("vcov")
    assert math.isclose(got.loc["iid", "estimate"], beta[0], rel_tol=1e-8)
    # Dummy regression has N - G - 1 + 1 residual df; the absorbed form uses N - G - 1.
    se_iid = math.sqrt((e @ e) / (n - G - 1) / sum(((x[g == lv] - x[g == lv].mean()) ** 2).sum() for lv in levels))
    assert math.isclose(got.loc["iid", "std_error"], se_iid, rel_tol=1e-8)
    xd = np.concatenate([x[g == lv] - x[g == lv].mean() for lv in levels])
    ed = np.concatenate([e[(g == lv).to_numpy()] for lv in levels])
    scores = []
    start = 0
    for lv in levels:
        m = int((g == lv).sum())
        scores.append((xd[start:start + m] * ed[start:start + m]).sum())
        start += m
    c = G / (G - 1) * (n - 1) / (n - 2)
    se_cl = math.sqrt(c * sum(s * s for s in scores)) / (xd @ xd)
    assert math.isclose(got.loc["clustered", "std_error"], se_cl, rel_tol=1e-7)
    assert got.loc["clustered", "groups"] == G and got.loc["clustered", "n_obs"] == n


def test_time_models_collect_the_four_models(spark, model_dir, sample):
    got = {(r.model, r.term): r.estimate for r in delivery.delivery_time_models(spark, model_dir).collect()}
    x, y = sample["order_time_of_day"].to_numpy(float), sample["delivery_time"].to_numpy(float)
    after, one, when = (x >= 11).astype(float), np.ones(len(x)), sample["order_time"].dt
    line = _ols(np.column_stack([one, x]), y)[0]
    jump = _ols(np.column_stack([one, x - 11, after, (x - 11) * after]), y)[0]
    expected = {("ols", "const"): line[0], ("ols", "order_time_of_day"): line[1]}
    expected |= dict(zip([("discontinuity", t) for t in ("Intercept", "x_centered", "after_cutoff", "x_after")], jump))
    for model, groups in (("weekday_fe", when.day_name()), ("day_of_month_fe", when.day)):
        dummies = [(groups == level).to_numpy(float) for level in groups.unique()]
        expected[model, "order_time_of_day"] = _ols(np.column_stack([x, *dummies]), y)[0][0]
    assert got.keys() == expected.keys() and len(got) == 8
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-7, abs_tol=1e-9) for k in expected)


def _dummy_fit(frame):
    """Slope and clustered error of a regression with a column per user and per date."""
    x, y = frame["x"].to_numpy(float), frame["y"].to_numpy(float)
    dummies = np.column_stack([(frame[c] == level).to_numpy(float) for c in ("user", "date") for level in frame[c].unique()])
    rest_x = x - dummies @ np.linalg.lstsq(dummies, x, rcond=None)[0]
    slope = rest_x @ y / (rest_x @ rest_x)
    rest = y - x * slope
    rest -= dummies @ np.linalg.lstsq(dummies, rest, rcond=None)[0]
    squares = sum((rest_x[own] @ rest[own]) ** 2 for own in (frame["user"] == u for u in frame["user"].unique()))
    users, dates, n = frame["user"].nunique(), frame["date"].nunique(), len(frame)
    return slope, math.sqrt(users / (users - 1) * (n - 1) / (n - dates - 1) * squares) / (rest_x @ rest_x), users, dates, n


def test_two_way_effects_equal_a_dummy_regression(spark, sf001):
    rng = np.random.default_rng(5)
    n = 400
    # Made-up rows: one user has a third of them, dates 8 and 9 share no user with the others.
    user = np.where(rng.random(n) < 0.33, 0, rng.integers(1, 60, n))
    date = rng.integers(0, 8, n)
    user[:20], date[:20] = rng.integers(100, 104, 20), rng.integers(8, 10, 20)
    x = rng.random(n) + 0.2 * date
    frame = pd.DataFrame({"user": user, "date": date, "x": x, "y": 3 * x + rng.random(n) + user % 7 + date})
    for made in (frame, frame.assign(y=frame["y"] + 50 * (frame["user"] == 0) - 9 * (frame["date"] == 3))):
        got = two_way_slope(spark.createDataFrame(made).repartition(5), "y", "x", "user", "date").first()
        assert np.allclose([got.estimate, got.std_error, got.units, got.periods, got.n_obs], _dummy_fit(frame), rtol=1e-8)
    lonely = two_way_slope(spark.createDataFrame(frame.drop_duplicates("user")), "y", "x", "user", "date").first()
    assert lonely.estimate is None and lonely.p_value is None and lonely.n_obs == frame["user"].nunique()
    assert tuple(two_way_slope(spark.createDataFrame(frame).limit(0), "y", "x", "user", "date").first()) == (None,) * 4 + (0, 0, 0)


def test_user_and_date_effects_of_the_sample(spark, sf001):
    sample = spark_pdf(delivery.delivery_sample(spark, sf001))
    lines = pd.read_parquet(f"{sf001}/order_lines.parquet").query("promise == '1'").sort_values("row_seq")
    buyers = lines.drop_duplicates(["order_id", "order_time"])[["order_id", "order_time", "user_id"]]
    frame = sample.astype({"order_time": buyers["order_time"].dtype}).merge(buyers, on=["order_id", "order_time"])
    frame = pd.DataFrame({"user": frame["user_id"], "date": frame["order_time"].dt.date, "x": frame["order_time_of_day"], "y": frame["delivery_time"]})
    # Users with one row say nothing about the slope, but count as users.
    several = frame[frame.groupby("user")["x"].transform("size") > 1]
    got = delivery.delivery_user_date_effects(spark, sf001).first()
    assert (got.users, got.n_obs, got.dates) == (frame["user"].nunique(), len(frame), frame["date"].nunique())
    assert math.isclose(got.estimate, _dummy_fit(several)[0], rel_tol=1e-7) and 0 <= got.p_value <= 1


def test_last_only_keeps_latest_package_then_filters(spark):
    from pyspark.sql import Row
    # Made-up rows: order A has packages after 10 h and 80 h; order B after 5 h and 30 h.
    lines = spark.createDataFrame([Row(order_id="A", order_time="2024-03-01 08:00:00", promise="1", row_seq=1),
                                   Row(order_id="B", order_time="2024-03-01 10:59:59", promise="1", row_seq=2),
                                   Row(order_id="C", order_time="2024-03-01 11:00:59", promise=None, row_seq=3)]) \
        .selectExpr("order_id", "cast(order_time as timestamp_ntz) order_time", "promise", "row_seq")
    packages = spark.createDataFrame([("A", "P1", "2024-03-01 18:00:00"), ("A", "P2", "2024-03-04 16:00:00"),
                                      ("B", "P3", "2024-03-01 15:59:59"), ("B", "P4", "2024-03-02 16:59:59"),
                                      ("C", "P5", "2024-03-02 11:00:59")], "order_id string, package_id string, a string") \
        .selectExpr("order_id", "package_id", "cast(a as timestamp_ntz) arr_time")
    all_rows = {r.package_id: r for r in delivery.delivery_sample_of(lines, packages).collect()}
    assert sorted(all_rows) == ["P1", "P3", "P4"]
    assert math.isclose(all_rows["P3"].order_time_of_day, 10 + 59 / 60)
    last = [r.package_id for r in delivery.delivery_sample_of(lines, packages, last_delivery_only=True).collect()]
    assert last == ["P4"]


@pytest.mark.parametrize("which", ["weekday", "day_of_month"])
def test_group_effects_are_the_dummy_regression_intercepts(spark, model_dir, sample, which):
    x = sample["order_time_of_day"].to_numpy(float)
    y = sample["delivery_time"].to_numpy(float)
    ts = sample["order_time"]
    g = ts.dt.day_name() if which == "weekday" else ts.dt.day
    levels = sorted(g.unique())
    # Without a global constant, each dummy's coefficient is that level's own intercept.
    X = np.column_stack([x] + [(g == lv).to_numpy(float) for lv in levels])
    beta, _, _ = _ols(X, y)
    fn = delivery.weekday_delivery_effects if which == "weekday" else delivery.day_of_month_delivery_effects
    got = spark_pdf(fn(spark, model_dir)).set_index(which)
    assert sorted(got.index) == levels
    for i, lv in enumerate(levels):
        mask = (g == lv).to_numpy()
        assert got.loc[lv, "n"] == mask.sum()
        assert math.isclose(got.loc[lv, "mean_delivery_time"], y[mask].mean(), rel_tol=1e-10)
        assert math.isclose(got.loc[lv, "mean_order_time_of_day"], x[mask].mean(), rel_tol=1e-10)
        assert math.isclose(got.loc[lv, "fixed_effect"], beta[i + 1], rel_tol=1e-8, abs_tol=1e-8)


def test_promise_hours_count_each_promise_of_an_order(spark):
    # Made-up rows: order A has lines under promises 1 and 2; B has a missing arrival; C has a NULL promise.
    lines = spark.createDataFrame([("A", "2024-03-01 08:00:00", "1"), ("A", "2024-03-01 08:00:00", "2"),
                                   ("A", "2024-03-01 08:00:00", "1"), ("B", "2024-03-01 10:00:00", "1"),
                                   ("C", "2024-03-01 10:00:00", None)], "order_id string, t string, promise string") \
        .selectExpr("order_id", "cast(t as timestamp_ntz) order_time", "promise")
    packages = spark.createDataFrame([("A", "2024-03-01 18:00:00"), ("A", "2024-03-05 08:00:00"), ("B", None),
                                      ("B", "2024-03-01 09:00:00"), ("C", "2024-03-01 12:00:00")],
                                     "order_id string, a string") \
        .selectExpr("order_id", "cast(a as timestamp_ntz) arr_time")
    got = {r.promise: r for r in delivery.promise_delivery_hours_of(lines, packages).collect()}
    assert sorted(got) == ["1", "2"]
    one, two = got["1"], got["2"]
    # Promise 1: A's packages at 10 h and 96 h, B's at -1 h (its missing arrival is not a delivery time).
    assert (one.orders, one.package_rows) == (2, 3)
    assert math.isclose(one.mean_delivery_time, (10 + 96 - 1) / 3)
    assert math.isclose(one.share_within_window, 1 / 3)
    assert (two.orders, two.package_rows) == (1, 2) and math.isclose(two.share_within_window, 0.5)


def test_model_report_matches_numpy(spark, sf001):
    report = {(r.model, r.term, r.statistic): r.value for r in delivery.delivery_model_report(spark, sf001).collect()}
    pdf = delivery.delivery_sample(spark, sf001).toPandas()
    y, x = pdf["delivery_time"].to_numpy(), pdf["order_time_of_day"].to_numpy()
    after = (x >= 11).astype(float)
    designs = {"ols": (["const", "order_time_of_day"], [x * 0 + 1, x]),
               "discontinuity": (["Intercept", "x_centered", "after_cutoff", "x_after"],
                                 [x * 0 + 1, x - 11, after, (x - 11) * after])}
    assert len(report) == 6 * 6 + 2 * 16
    for model, (terms, columns) in designs.items():
        matrix = np.column_stack(columns)
        beta = np.linalg.lstsq(matrix, y, rcond=None)[0]
        rest = y - matrix @ beta
        assert np.allclose([report[model, t, "estimate"] for t in terms], beta, rtol=1e-7)
        errors = np.sqrt(np.diag(np.linalg.inv(matrix.T @ matrix)) * (rest @ rest) / (len(y) - len(terms)))
        assert np.allclose([report[model, t, "std_error"] for t in terms], errors, rtol=1e-7)
        assert np.isclose(report[model, "", "r_squared"], 1 - rest @ rest / ((y - y.mean()) ** 2).sum())
        assert np.isclose(report[model, "", "condition_number"], np.linalg.cond(matrix), rtol=1e-7)


def test_omnibus_of_known_moments():
    # Moments of a normal sample give a small statistic, those of a skewed one a large one.
    assert omnibus_statistic(1000, 0.0, 3.0) < 0.1 and omnibus_statistic(1000, 1.0, 4.0) > 100
    assert omnibus_statistic(7, 0.0, 3.0) is None
    # The numbers 0 to 19: no skew, and a kurtosis test value of -1.70581.
    assert math.isclose(omnibus_statistic(20, 0.0, 3 - 6 * 401 / (5 * 399)), 1.7058104152122062 ** 2, rel_tol=1e-9)
