"""Click latency histograms maintained incrementally as click files land.

Clicks are read as a file stream with a declared schema; order lines and
packages are fixed tables. Their weighted, time-bucketed targets are written
once as a bucketed table, so each micro-batch joins only its new clicks
against a pre-laid-out table. A running count per (series, hours) (at most
two series x 25 hours of state) is kept in the checkpointed state store. A
restarted query resumes from its checkpoint without counting any click twice.

Every batch writes the complete result as one file in a folder of its own, and
readers take the newest folder that has one. So they see the old or the new
histogram at every moment, also after a crash. A new checkpoint folder needs a
new sink folder.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.latency import bucket_targets, count_lags, join_bucketed, weighted_targets
from orderlens.session import run_dir
from orderlens.sources.tables import RAW_SCHEMAS

STATE_PARTITIONS = 4  # the counts are at most 50 rows, and each partition is committed with every batch
RESULTS_KEPT = 10  # newest results of a run that stay for readers that have begun
SINK = "series string, hours int, n bigint, batch bigint"


@dataclass
class LatencyStream:
    landing_dir: str
    targets_table: str
    sink_path: str
    checkpoint_path: str
    rounding: str = "half_even"
    max_hours: int = 24
    bucket_hours: float = 48.0
    files_per_batch: int = 1


def prepare_targets(spark: SparkSession, lines: DataFrame, packages: DataFrame, table: str,
                    max_hours: int = 24, bucket_hours: float = 48.0, buckets: int | None = None) -> None:
    """Write the fixed side once to the shared folder, bucketed on the join key, if not written yet."""
    if spark.catalog.tableExists(table):
        return
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = bucket_targets(weighted_targets(lines, packages), -0.5, max_hours + 0.5, bucket_hours)
    key = ("user_id", "sku_id", "bucket")
    # Rebalanced on the bucket key: whole buckets per write task, hot buckets split over several files.
    t.hint("rebalance", n, *key).write.format("parquet").bucketBy(n, *key) \
        .option("path", run_dir(spark, "latency-targets")).saveAsTable(table)


def start(spark: SparkSession, job: LatencyStream, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream; returns the running query."""
    clicks = (spark.readStream.schema(RAW_SCHEMAS["click_log"])
              .option("maxFilesPerTrigger", job.files_per_batch).parquet(job.landing_dir))
    pairs = join_bucketed(clicks, spark.table(job.targets_table), -0.5, job.max_hours + 0.5, job.bucket_hours)
    hist = count_lags(pairs, job.rounding, job.max_hours)

    written: list[str] = []

    def publish(result: DataFrame, batch_id: int) -> None:
        # Complete mode: every batch carries the full histogram. A batch replayed after a failure writes the same rows again.
        folder = posixpath.join(job.sink_path, f"batch={batch_id}")
        result.coalesce(1).write.mode("append").parquet(folder)
        written.append(folder)
        if len(written) > RESULTS_KEPT:
            path = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    writer = (hist.writeStream.outputMode("complete").option("checkpointLocation", job.checkpoint_path)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A stream takes the session's settings as it starts. Clicks still go to as many tasks as the targets have buckets.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def read_sink(spark: SparkSession, job: LatencyStream) -> DataFrame:
    """The histogram as last published: series, hours, n (empty before the first batch)."""
    try:
        results = spark.read.schema(SINK).parquet(job.sink_path)
    except AnalysisException:
        results = spark.createDataFrame([], SINK)
    newest = results.select(F.max("batch")).scalar()
    return results.where(F.col("batch") == newest).select("series", "hours", "n").distinct()


def run_until_caught_up(spark: SparkSession, job: LatencyStream) -> DataFrame:
    """Process every landed file, then return the published histogram."""
    q = start(spark, job, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_sink(spark, job)
