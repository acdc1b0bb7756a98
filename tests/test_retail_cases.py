"""Hand cases for the order metrics, join weights and latency rounding."""

import datetime as dt
import math

from orderlens.operators.latency import latency_histogram
from orderlens.plans import retail

from .compare import spark_pdf

LINE_DDL = ("order_id string, user_id string, sku_id string, order_time timestamp_ntz, quantity bigint, "
            "final_unit_price double, promise string, row_seq bigint")
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_lines_not_skus_and_tie_to_smallest_order(spark):
    lines = spark.createDataFrame([("B", "U1", "S1", T0, 2, 5.0, "1", 1), ("A", "U1", "S1", T0, 3, 2.0, "1", 2),
                                   ("A", "U1", "S2", T0, 4, 1.0, "1", 3)], LINE_DDL)
    assert retail.mean_lines_per_user_of(lines).first()[0] == 3.0
    top = retail.most_expensive_order_of(lines).collect()
    assert {r.order_id for r in top} == {"A"} and len(top) == 2 and top[0].order_cost == 10.0


def test_inner_and_left_coverage_and_package_weights(spark):
    lines = spark.createDataFrame([("A", "U1", "S1", T0, 1, 1.0, "1", 1), ("A", "U1", "S2", T0, 1, 1.0, "1", 2),
                                   ("B", "U2", "S1", T0, 1, 1.0, "1", 3)], LINE_DDL)
    shoppers = spark.createDataFrame([("U1", 1), ("U2", 1)], "user_id string, user_level int")
    packages = spark.createDataFrame([("A", "P1", T0, T0), ("A", "P2", T0, T0)],
                                     "order_id string, package_id string, ship_out_time timestamp_ntz, "
                                     "arr_time timestamp_ntz")
    inner = retail.delivery_coverage_of(lines, shoppers, packages).first()
    left = retail.delivery_coverage_of(lines, shoppers, packages, how="left").first()
    assert (inner.joined_rows, inner.coverage_pct) == (4, 100.0)
    assert (left.joined_rows, left.covered_rows, left.coverage_pct) == (5, 4, 80.0)
    assert retail.packages_per_order_of(lines, shoppers, packages).first()[0] == 4.0
    assert retail.packages_per_order_of(lines, shoppers, packages, distinct=True).first()[0] == 2.0


def test_rounding_rules_at_the_band_edges(spark):
    lags = [-1801, -1800, 1800, 5400, 9000, 88200, 88201]
    clicks = spark.createDataFrame([("U1", f"S{i}", T0, T0) for i in range(len(lags))],
                                   "user_id string, sku_id string, request_time timestamp_ntz, received_at timestamp_ntz")
    lines = spark.createDataFrame([(f"O{i}", "U1", f"S{i}", T0 + dt.timedelta(seconds=s), 1, 1.0, "1", i)
                                   for i, s in enumerate(lags)], LINE_DDL)
    packages = spark.createDataFrame([(f"O{i}", f"P{i}", None, None) for i in range(len(lags))],
                                     "order_id string, package_id string, ship_out_time timestamp_ntz, "
                                     "arr_time timestamp_ntz")
    even = {r.hours: r.n for r in latency_histogram(clicks, lines, packages, "half_even", ("order",)).collect()}
    away = {r.hours: r.n for r in latency_histogram(clicks, lines, packages, "half_away", ("order",)).collect()}
    assert even == {0: 2, 2: 2, 24: 1}
    assert away == {1: 1, 2: 1, 3: 1}


def test_every_click_pairs_with_every_line_and_package(spark):
    clicks = spark.createDataFrame([("U1", "S1", T0, T0), ("U1", "S1", T0, T0)],
                                   "user_id string, sku_id string, request_time timestamp_ntz, received_at timestamp_ntz")
    lines = spark.createDataFrame([("O1", "U1", "S1", T0 + dt.timedelta(hours=1), 1, 1.0, "1", 1)], LINE_DDL)
    packages = spark.createDataFrame([("O1", "P1", T0 + dt.timedelta(hours=2), None),
                                      ("O1", "P2", T0 + dt.timedelta(hours=3), None)],
                                     "order_id string, package_id string, ship_out_time timestamp_ntz, "
                                     "arr_time timestamp_ntz")
    got = {(r.series, r.hours): r.n for r in latency_histogram(clicks, lines, packages).collect()}
    assert got == {("order", 1): 4, ("ship", 2): 2, ("ship", 3): 2}


def test_approximate_orders_within_ten_percent(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        approx = spark_pdf(retail.approx_orders_per_user(spark, folder)).set_index("user_id")["orders"]
        lines = spark_pdf(spark.read.parquet(f"{folder}/order_lines.parquet"))
        exact = lines.groupby("user_id")["order_id"].nunique()
        assert set(approx.index) == set(exact.index) and approx.index.is_unique
        for user, n in exact.items():
            assert approx[user] >= 1 and math.isclose(approx[user], n, rel_tol=0.10)


def test_elapsed_time_ignores_session_zone(spark):
    from pyspark.sql import functions as F

    from orderlens.functions.timecols import elapsed_hours, epoch_seconds, julian_day
    # 01:30 to 03:30 on the US daylight-saving morning is two wall-clock hours.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 250000))],
                               "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(elapsed_hours("a", "b").alias("h"), epoch_seconds("a").alias("s"),
                      julian_day("a").alias("j")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert math.isclose(r.h, 2 + 0.25 / 3600, rel_tol=1e-12)
    assert r.s == 1710034200
    assert math.isclose(r.j, 2460379.5625, rel_tol=1e-12)


def test_bucket_width_changes_nothing_but_the_partitioning(spark, sf001):
    from orderlens.operators.latency import clicks_followed_within
    from orderlens.plans.latency import _raw
    clicks, lines, packages = _raw(spark, sf001)
    hist = {w: sorted(map(tuple, latency_histogram(clicks, lines, packages, bucket_hours=w).collect()))
            for w in (25.0, 48.0, 100.0)}
    assert hist[25.0] == hist[48.0] == hist[100.0] and len(hist[48.0]) > 0
    times = lines.select("user_id", "sku_id", lines["order_time"].alias("t"))
    signed_in = clicks.where("user_id IS NOT NULL AND user_id != '-' AND request_time IS NOT NULL")
    kept = {w: clicks_followed_within(signed_in, times, 24.0, w).count() for w in (24.0, 48.0, 100.0)}
    assert kept[24.0] == kept[48.0] == kept[100.0] > 0
