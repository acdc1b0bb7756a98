"""One stored table of order lines, kept up to date from successive full exports.

The table only ever grows: a load appends the lines that are new or changed,
and readers take the latest version of each. So a load writes no more than what
changed, a failed one leaves readers the old lines, and running it again adds
only what is missing. Faulty lines go to a quarantine table instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.curated import CURATED_LINE_COLUMNS, CURATED_RULES, CuratedStore, curate_order_lines, exports_by_load, write_bucketed
from orderlens.session import run_dir, staged

KEY = ("order_id", "sku_id")
VALUES = [c for c in CURATED_LINE_COLUMNS if c not in KEY]
LINES, QUARANTINE = "merged_lines", "merged_lines_quarantine"


def current_lines(spark: SparkSession, store: CuratedStore) -> DataFrame:
    """Every stored line as last changed, with ``added_load`` and ``changed_load``; empty before the first load."""
    if not spark.catalog.tableExists(store.name(LINES)):
        return spark.createDataFrame([], "order_id string, sku_id string, user_id string, order_time timestamp_ntz, quantity bigint, "
                                         "final_unit_price double, added_load bigint, changed_load bigint")
    version = F.struct(*VALUES, "added_load", "changed_load")
    latest = spark.table(store.name(LINES)).groupBy(*KEY).agg(F.max_by(version, F.col("changed_load")).alias("line"))
    return latest.select(*KEY, "line.*")


def fault(lines: DataFrame) -> DataFrame:
    """``lines`` with the ``reason`` why each breaks the rules of curated lines, NULL if it keeps them."""
    rules = CURATED_RULES[0]
    found = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in rules.not_null]
    found += [F.when(F.length(c) != rules.length, F.lit(f"{c} is not {rules.length} characters long")) for c in rules.fixed_length]
    return lines.withColumn("reason", F.nullif(F.concat_ws("; ", *found), F.lit("")))


def merge_lines(spark: SparkSession, export: DataFrame, load_no: int, store: CuratedStore) -> None:
    """Add the export's new lines to the stored table, update changed ones and set faulty ones aside.

    A faulty line leaves the stored line of its key as it was, and stored lines
    that the export lacks stay. Loads run in ascending order.
    """
    store.ensure(spark)
    stored = current_lines(spark, store)
    last = stored.agg(F.max("changed_load")).first()[0]
    if last is not None and load_no < last:
        raise ValueError(f"load {load_no} is older than the stored load {last}")
    batch = staged(fault(curate_order_lines(export)), "merge-batch")

    faulty = batch.where("reason IS NOT NULL").withColumn("load_no", F.lit(load_no).cast("bigint"))
    if spark.catalog.tableExists(store.name(QUARANTINE)):
        held = spark.table(store.name(QUARANTINE)).where(F.col("load_no") == load_no)
        faulty = faulty.join(held, [faulty[k].eqNullSafe(held[k]) for k in KEY], "left_anti")
    faulty.select("load_no", "reason", *CURATED_LINE_COLUMNS).write.mode("append").format("parquet").saveAsTable(store.name(QUARANTINE))

    before = stored.select(*KEY, F.struct(*VALUES).alias("before"), "added_load")
    new = (batch.where("reason IS NULL").join(before, [*KEY], "left").where(~F.col("before").eqNullSafe(F.struct(*VALUES)))
           .select(*CURATED_LINE_COLUMNS, F.coalesce("added_load", F.lit(load_no)).cast("bigint").alias("added_load"),
                   F.lit(load_no).cast("bigint").alias("changed_load")))
    write_bucketed(staged(new, "merge-changes"), store.name(LINES), KEY, KEY, store.bucket_count(spark), mode="append")


def order_lines_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every export into a new stored table, one load after the other, and return its lines."""
    folder = run_dir(spark, "line-merge")
    store = CuratedStore(posixpath.basename(folder).replace("-", "_"), folder)
    for load_no, exports in exports_by_load(spark, data_dir, ["export_lines"]):
        merge_lines(spark, exports["export_lines"], load_no, store)
    return current_lines(spark, store)
