"""Hand cases for the weekly click-to-order histogram and the ISO week helpers."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from orderlens.functions.timecols import iso_week_number, iso_week_start, iso_week_year
from orderlens.operators.latency import latency_histogram
from orderlens.plans.latency import click_latency_by_week_of

LINE_DDL = "order_id string, user_id string, sku_id string, order_time timestamp_ntz"
PACKAGE_DDL = "order_id string, ship_out_time timestamp_ntz"
CLICK_DDL = "user_id string, sku_id string, request_time timestamp_ntz"


def test_iso_week_fields_across_a_year_end(spark):
    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2025, 1, 5), dt.date(2021, 1, 3),
            dt.date(2020, 12, 31), dt.date(2026, 3, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(iso_week_start("d"), iso_week_year("d"), iso_week_number("d")).collect()]
    expected = []
    for d in days:
        year, week, weekday = d.isocalendar()
        expected.append((d - dt.timedelta(days=weekday - 1), year, week))
    assert got == expected


def test_pairs_fall_in_the_week_of_the_order(spark):
    sunday = dt.datetime(2024, 12, 29, 23, 0)
    monday = dt.datetime(2024, 12, 30, 1, 0)
    lines = spark.createDataFrame([("A", "U1", "S1", sunday), ("B", "U1", "S1", monday),
                                   ("C", "U2", "S1", monday), ("D", None, "S1", monday)], LINE_DDL)
    # Order A has two packages, so its pairs count twice; order D has no user and never pairs.
    packages = spark.createDataFrame([("A", sunday), ("A", sunday), ("B", None), ("C", monday), ("D", monday)],
                                     PACKAGE_DDL)
    clicks = spark.createDataFrame([("U1", "S1", dt.datetime(2024, 12, 29, 22, 0)),
                                    ("U2", "S1", dt.datetime(2024, 12, 29, 1, 0)),
                                    ("U1", "S1", None)], CLICK_DDL)
    rows = sorted(tuple(r) for r in click_latency_by_week_of(clicks, lines, packages).collect())
    assert rows == [(dt.date(2024, 12, 23), 2024, 52, 1, 2), (dt.date(2024, 12, 30), 2025, 1, 3, 1),
                    (dt.date(2024, 12, 30), 2025, 1, 24, 1)]


@pytest.mark.parametrize("series", ["order", "ship"])
def test_weeks_sum_to_the_season_histogram(spark, sf001, series):
    from orderlens.plans.latency import _raw
    clicks, lines, packages = _raw(spark, sf001)
    weekly = (click_latency_by_week_of(clicks, lines, packages, series=series)
              .groupBy("hours").agg(F.sum("n").alias("n")))
    season = latency_histogram(clicks, lines, packages, series=(series,)).select("hours", "n")
    assert sorted(map(tuple, weekly.collect())) == sorted(map(tuple, season.collect()))
