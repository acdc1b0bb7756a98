"""The incremental click latency histogram against the batch one, over files landed by the test."""

import datetime as dt
import os
import tempfile
import uuid

from orderlens.operators.latency import latency_histogram
from orderlens.session import shared_dir
from orderlens.streaming import latency_stream
from orderlens.streaming.latency_stream import LatencyStream, prepare_targets, read_sink, run_until_caught_up

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
CLICK_DDL = "user_id string, sku_id string, request_time timestamp_ntz, received_at timestamp_ntz"


def _h(hours):
    return T0 + dt.timedelta(hours=hours)


def test_stream_resumes_and_equals_batch(spark):
    # Made-up orders: A has two packages (pairs count twice); B repeats a line; C has no package.
    lines = spark.createDataFrame([("A", "U1", "S1", _h(10)), ("B", "U1", "S1", _h(30)), ("B", "U1", "S1", _h(30)),
                                   ("C", "U2", "S2", _h(5))],
                                  "order_id string, user_id string, sku_id string, order_time timestamp_ntz")
    packages = spark.createDataFrame([("A", _h(12)), ("A", _h(20)), ("B", None)],
                                     "order_id string, ship_out_time timestamp_ntz")
    clicks = [("U1", "S1", _h(0), _h(0)), ("U1", "S1", _h(9.5), _h(9.5)),
              ("U2", "S2", _h(1), _h(1)), ("U1", "S1", _h(29.5), _h(40)),
              ("U1", "S1", _h(6), _h(41)), (None, "S1", _h(9), _h(42)),
              ("U1", "S1", None, _h(43))]
    base = tempfile.mkdtemp(prefix="orderlens-stream-test-")
    landing = os.path.join(base, "landing")
    table = f"stream_targets_{uuid.uuid4().hex[:8]}"
    prepare_targets(spark, lines, packages, table)
    assert all(shared_dir(spark) in f for f in spark.table(table).inputFiles())
    job = LatencyStream(landing_dir=landing, targets_table=table, sink_path=os.path.join(base, "sink"),
                        checkpoint_path=os.path.join(base, "checkpoint"))
    seen = []
    for batch in (clicks[:3], clicks[3:5], clicks[5:]):
        spark.createDataFrame(batch, CLICK_DDL).coalesce(1).write.mode("append").parquet(landing)
        seen.extend(batch)
        streamed = sorted(map(tuple, run_until_caught_up(spark, job).collect()))
        expected = latency_histogram(spark.createDataFrame(seen, CLICK_DDL), lines, packages)
        assert streamed == sorted(map(tuple, expected.collect()))
    # A restart with nothing new must not count any click twice.
    assert sorted(map(tuple, run_until_caught_up(spark, job).collect())) == streamed
    assert sum(n for _, _, n in streamed) > 0
    # Readers keep the last result while a batch is being written, after it broke off, and when it was written twice.
    folder = os.path.join(job.sink_path, "batch=99")
    os.makedirs(os.path.join(folder, "_temporary"))
    assert sorted(map(tuple, read_sink(spark, job).collect())) == streamed
    for _ in range(2):
        spark.createDataFrame([("order", 0, 7)], "series string, hours int, n bigint").write.mode("append").parquet(folder)
        assert list(map(tuple, read_sink(spark, job).collect())) == [("order", 0, 7)]


def test_old_results_are_removed(spark, monkeypatch):
    monkeypatch.setattr(latency_stream, "RESULTS_KEPT", 2)
    base = tempfile.mkdtemp(prefix="orderlens-stream-test-")
    landing, table = os.path.join(base, "landing"), f"stream_targets_{uuid.uuid4().hex[:8]}"
    # Made-up rows: one order and five files with a click each.
    prepare_targets(spark, spark.createDataFrame([("A", "U1", "S1", _h(10))], "order_id string, user_id string, sku_id string, order_time timestamp_ntz"),
                    spark.createDataFrame([("A", _h(12))], "order_id string, ship_out_time timestamp_ntz"), table)
    for i in range(5):
        spark.createDataFrame([("U1", "S1", _h(i), _h(i))], CLICK_DDL).coalesce(1).write.mode("append").parquet(landing)
    job = LatencyStream(landing, table, os.path.join(base, "sink"), os.path.join(base, "checkpoint"))
    assert run_until_caught_up(spark, job).agg({"n": "sum"}).first()[0] == 10
    assert sorted(os.listdir(job.sink_path)) == ["batch=3", "batch=4"]


def test_few_counts_are_kept_in_few_partitions(spark):
    base = tempfile.mkdtemp(prefix="orderlens-stream-test-")
    landing, table = os.path.join(base, "landing"), f"stream_targets_{uuid.uuid4().hex[:8]}"
    prepare_targets(spark, spark.createDataFrame([("A", "U1", "S1", _h(10))], "order_id string, user_id string, sku_id string, order_time timestamp_ntz"),
                    spark.createDataFrame([("A", _h(12))], "order_id string, ship_out_time timestamp_ntz"), table)
    spark.createDataFrame([("U1", "S1", _h(0), _h(0))], CLICK_DDL).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job = LatencyStream(landing, table, os.path.join(base, "sink"), os.path.join(base, "checkpoint"), files_per_batch=100)
    assert sorted(map(tuple, run_until_caught_up(spark, job).collect())) == [("order", 10, 1), ("ship", 12, 1)]
    assert len([d for d in os.listdir(os.path.join(base, "checkpoint", "state", "0")) if d.isdigit()]) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "4"
