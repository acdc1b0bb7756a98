"""Sessions, event logs and bundles against plain Python and hand cases; all rows are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from orderlens.plans.curated import curate_clicks, curate_order_lines
from orderlens.sources.tables import RAW_SCHEMAS, escape_line_breaks, read_csv, select_schema, unescape_line_breaks

T0 = dt.datetime(2024, 3, 1, 22, 0, 0)
CLICKS = "user_id string, sku_id string, request_time timestamp_ntz"


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def _lines(spark, rows):
    return spark.createDataFrame([(o, u, s, t, 1, 2.0, "1", i) for i, (o, u, s, t) in enumerate(rows)], RAW_SCHEMAS["order_lines"])


def _sessions(clicks, lines):
    """Visits found by walking through each user's clicks."""
    by_user = defaultdict(list)
    for user, sku, time in clicks:
        if user not in (None, "-"):
            orders = [(at, order) for order, u, s, at in lines if (u, s) == (user, sku) and at >= time]
            by_user[user].append((time, sku, min(orders)[1] if orders else None))
    out = []
    for user, seen in by_user.items():
        visits = []
        for click in sorted(seen, key=lambda c: c[0]):
            if not visits or click[0] - visits[-1][-1][0] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(click)
        out += [(user, v[0][0], v[-1][0], len(v), len({s for _, s, _ in v} - {None}), len({o for *_, o in v} - {None})) for v in visits]
    return sorted(out)


def _random_rows(seed):
    rng = random.Random(seed)
    users, skus = ["U1", "U2", "U3", "-", None], ["S1", "S2", "S3"]
    steps = [0, 1, 29, 30, 31, 45, 200, 1_500, 3_000]
    clicks, now = [], 0
    for _ in range(600):
        now += rng.choice(steps) / 3
        clicks.append((rng.choice(users), rng.choice([*skus, None]), minutes(round(now))))
    clicks += clicks[::7]
    lines = [(f"O{i}", rng.choice(users[:3]), sku, minutes(rng.randint(0, round(now)))) for i in range(60) for sku in rng.sample(skus, 2)]
    return clicks, lines


def test_escaped_csv_is_read_in_pieces(spark, tmp_path):
    texts = ["plain", 'quo"te, comma', "line\nbreak", "\\n", "\\\n\r\\\\", "trailing ", "\\", None]
    rows = [(text, f"S{i}", T0) for i, text in enumerate(texts * 500)]
    frame = spark.createDataFrame(rows, CLICKS)
    same = frame.select(unescape_line_breaks(escape_line_breaks(F.col("user_id"))).alias("t")).collect()
    assert [r.t for r in same] == [r[0] for r in rows]
    path = str(tmp_path / "clicks.csv")
    (frame.select(*[escape_line_breaks(F.col(c).cast("string")).alias(c) for c in frame.columns]).coalesce(1)
     .write.options(header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        schema = select_schema("click_log", "user_id", "sku_id", "request_time")
        read = read_csv(spark, path, schema, line_breaks="escaped")
        assert len(read.inputFiles()) == 1 and read.rdd.getNumPartitions() > 4
        assert read_csv(spark, path, schema).rdd.getNumPartitions() == 1
        assert sorted(map(tuple, read.collect()), key=repr) == sorted(rows, key=repr)
    finally:
        spark.conf.set(setting, before)
