"""Curated tables: typed, deduplicated, validated copies of the raw exports.

The curated tables are ``order_lines``, ``deliveries``, ``clicks`` and
``users``. They are built lazily from the raw tables, checked against the
declared rules, and written as bucketed catalog tables so that lookups and
joins by ``user_id``/``sku_id`` (lines, clicks) and ``user_id`` (users) read
co-located buckets without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.dedup import first_non_null, first_row, keep_largest
from orderlens.operators.quality import ForeignKey, TableRules, evaluate_rules
from orderlens.session import run_dir, shared_dir, staged
from orderlens.sources.tables import read_raw

log = logging.getLogger(__name__)

CURATED_LINE_COLUMNS = ["order_id", "sku_id", "user_id", "order_time", "quantity", "final_unit_price"]

# Declared rules of the four curated tables.
CURATED_RULES = [
    TableRules("order_lines",
               not_null=("order_id", "sku_id", "user_id", "order_time", "quantity", "final_unit_price"),
               fixed_length=("order_id", "sku_id", "user_id"), primary_key=("order_id", "sku_id")),
    TableRules("deliveries", not_null=("order_id", "package_id", "ship_out_time"),
               fixed_length=("order_id", "package_id"), primary_key=("order_id", "package_id"),
               foreign_keys=(ForeignKey("order_id", "order_lines", "order_id"),)),
    TableRules("clicks", not_null=("user_id", "sku_id", "request_time"), fixed_length=("user_id", "sku_id"),
               foreign_keys=(ForeignKey("user_id", "order_lines", "user_id"),
                             ForeignKey("sku_id", "order_lines", "sku_id"))),
    TableRules("users", not_null=("user_id", "plus"), fixed_length=("user_id",), domain={"plus": (0, 1)},
               primary_key=("user_id",)),
]

# Bucketing of each stored curated table: (bucket columns, sort columns).
CURATED_LAYOUT = {
    "order_lines": (("user_id", "sku_id"), ("user_id", "sku_id")),
    "deliveries": (("order_id",), ("order_id",)),
    "clicks": (("user_id", "sku_id"), ("user_id", "sku_id")),
    "users": (("user_id",), ("user_id",)),
}


# ---------------------------------------------------------------- builders

def curate_order_lines(raw: DataFrame) -> DataFrame:
    """One row per (order_id, sku_id); each column its first non-NULL value by row_seq."""
    return first_non_null(raw, ["order_id", "sku_id"],
                          ["user_id", "order_time", "quantity", "final_unit_price"]).select(*CURATED_LINE_COLUMNS)


def curate_shoppers(raw: DataFrame) -> DataFrame:
    """One row per user_id with its first non-NULL membership flag."""
    return first_non_null(raw.select("user_id", "plus", "row_seq"), ["user_id"], ["plus"])


def curate_deliveries(raw: DataFrame) -> DataFrame:
    """Every package row, projected to order, package and ship-out time."""
    return raw.select("order_id", "package_id", "ship_out_time")


def curate_clicks(raw: DataFrame, placeholder: str = "-") -> DataFrame:
    """Clicks without the signed-out placeholder user; NULL users are kept."""
    return raw.where(~F.col("user_id").eqNullSafe(placeholder)).select("user_id", "sku_id", "request_time")


def curated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "order_lines": curate_order_lines(read_raw(spark, data_dir, "order_lines")),
        "deliveries": curate_deliveries(read_raw(spark, data_dir, "deliveries")),
        "clicks": curate_clicks(read_raw(spark, data_dir, "click_log")),
        "users": curate_shoppers(read_raw(spark, data_dir, "shoppers")),
    }


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return evaluate_rules(tables, CURATED_RULES)


# ---------------------------------------------------------------- atomic load

@dataclass
class CuratedStore:
    """Where curated tables live: a catalog database at a shared location.

    Every load writes new tables. The view ``published`` names the current
    one of each kind; replacing that single view publishes all four at once.
    The table ``loads`` records what each load writes, also one that fails, so
    any later process can tell which tables no reader needs (``superseded``).
    ``buckets`` defaults to the session's shuffle partition count, so the
    layout grows with the cluster and bucketed joins line up with shuffles.
    """
    database: str
    location: str
    buckets: int | None = None
    loads: list[list[str]] = field(default_factory=list)  # tables this object published, oldest load first

    def bucket_count(self, spark: SparkSession) -> int:
        return self.buckets or bucket_default(spark)

    def ensure(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def published(self, spark: SparkSession) -> DataFrame:
        """table_name, stored_as, version, row_count and written_at of each published table; empty before the first load."""
        if spark.catalog.tableExists(self.name("published")):
            return spark.table(self.name("published"))
        return spark.createDataFrame([], "table_name string, stored_as string, version bigint, row_count bigint, "
                                         "written_at timestamp_ltz")

    def table(self, spark: SparkSession, kind: str) -> DataFrame:
        """The published curated table of one kind."""
        row = self.published(spark).where(F.col("table_name") == kind).first()
        if row is None:
            raise LookupError(f"no load of {kind} has been published")
        return spark.table(self.name(row["stored_as"]))

    def record(self, spark: SparkSession, tables: dict[str, str], version: int) -> None:
        """Note the tables that a load is about to write."""
        row = (version, list(tables.values()), dt.datetime.now(dt.timezone.utc))
        (spark.createDataFrame([row], "version bigint, tables array<string>, started_at timestamp_ltz").coalesce(1)
         .write.mode("append").format("parquet").saveAsTable(self.name("loads")))

    def superseded(self, spark: SparkSession) -> list[str]:
        """Stored tables, of any run, from before the load that preceded the published one.

        They are yours to drop: a load only drops what its own process wrote.
        """
        published = {r["stored_as"] for r in self.published(spark).collect()}
        if not published:
            return []
        loads = [r["tables"] for r in spark.table(self.name("loads")).orderBy("started_at").collect()]  # one row per load
        current = next(i for i, tables in enumerate(loads) if published.intersection(tables))
        older = [name for tables in loads[:max(current - 1, 0)] for name in tables]
        return [name for name in older if spark.catalog.tableExists(self.name(name))]

    def publish(self, spark: SparkSession, tables: dict[str, str], counts: dict[str, int], version: int) -> None:
        """Point readers at ``tables`` in one step, then drop what this object published two loads ago."""
        now = dt.datetime.now(dt.timezone.utc).isoformat(sep=" ")
        rows = ", ".join(f"('{kind}', '{name}', {version}L, {counts[kind]}L, TIMESTAMP_LTZ '{now}')"
                         for kind, name in tables.items())
        spark.sql(f"CREATE OR REPLACE VIEW {self.name('published')} AS SELECT * FROM VALUES {rows} "
                  "AS t(table_name, stored_as, version, row_count, written_at)")
        self.loads.append(list(tables.values()))
        while len(self.loads) > 2:  # the previous load stays for readers that still use it
            for name in self.loads.pop(0):
                spark.sql(f"DROP TABLE IF EXISTS {self.name(name)}")


def bucket_default(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(df: DataFrame, table: str, by: tuple[str, ...], sort: tuple[str, ...], buckets: int,
                   mode: str = "errorifexists") -> None:
    """Save a bucketed, sorted table, a few files per bucket.

    The rows are first rebalanced on the bucket columns into ``buckets``
    shuffle partitions, the same hash as bucketing, so a write task holds
    whole buckets instead of writing a file for every bucket. Adaptive
    execution then merges small neighbouring buckets into one task and
    splits a bucket larger than the advisory partition size over several
    tasks (several files of that bucket), so a hot key never lands in one
    write task.
    """
    (df.hint("rebalance", buckets, *by).write.mode(mode).format("parquet")
       .bucketBy(buckets, *by).sortBy(*sort).saveAsTable(table))


def default_store(spark: SparkSession) -> CuratedStore:
    return CuratedStore("orderlens_curated", posixpath.join(shared_dir(spark), "orderlens", "curated"))


def load_curated(spark: SparkSession, tables: dict[str, DataFrame], store: CuratedStore,
                 version: int | None = None) -> DataFrame:
    """Validate and publish the four curated tables together, or none of them.

    The curated rows are staged in the shared folder and every rule is
    counted on them. Only if no blocking rule is broken are they written as
    stored tables, and only when all four are complete does one view change
    make them the published ones. A load that is blocked or fails midway
    leaves the published tables as they were. ``version`` names the load
    (default: the time in milliseconds).
    Returns table_name, row_count, blocking_violations, written.
    """
    store.ensure(spark)
    rows = {kind: staged(df, f"curated-{kind}") for kind, df in tables.items()}
    counts = {kind: df.count() for kind, df in rows.items()}
    blocking = dict.fromkeys(rows, 0)
    for r in rule_violations(rows).where("blocking").collect():  # one row per declared rule
        blocking[r["table_name"]] += r["violations"]
    ok = not any(blocking.values())
    if ok:
        run = uuid.uuid4().hex[:12]
        stored = {kind: f"{kind}_v{run}" for kind in rows}
        version = int(time.time() * 1000) if version is None else version
        store.record(spark, stored, version)
        for kind, df in rows.items():
            by, sort = CURATED_LAYOUT[kind]
            write_bucketed(df, store.name(stored[kind]), by, sort, store.bucket_count(spark))
        store.publish(spark, stored, counts, version)
    else:
        log.warning("curated load blocked: %s", blocking)
    return spark.createDataFrame([(kind, counts[kind], blocking[kind], ok) for kind in rows],
                                 "table_name string, row_count bigint, blocking_violations bigint, written boolean")


# ---------------------------------------------------------------- month-by-month append

def append_by_month(spark: SparkSession, raw_lines: DataFrame, table: str, buckets: int | None = None
                    ) -> list[dict]:
    """Append curated lines one calendar month per batch to an empty stored table.

    Before each append, not_null, length_10 and the primary key are checked
    over the stored plus the new rows; a batch that breaks a rule is not
    appended and the run stops there, keeping earlier months. Returns one
    report entry per attempted batch, also stored as the table ``<table>_report``.
    """
    rules = CURATED_RULES[0]
    buckets = buckets or bucket_default(spark)
    key = ("order_id", "sku_id")
    write_bucketed(curate_order_lines(raw_lines).limit(0), table, key, key, buckets)
    # The export is read once and stored in a folder per month, so each batch reads its own month only.
    monthly = (raw_lines.select(*CURATED_LINE_COLUMNS, "row_seq", F.date_format("order_time", "yyyy-MM").alias("month"))
               .where("month IS NOT NULL"))
    folder = run_dir(spark, "monthly-lines")
    monthly.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    monthly = spark.read.schema(monthly.schema).parquet(folder)
    # Distinct months of the export: a handful of rows.
    months = sorted(r[0] for r in monthly.select("month").distinct().collect())
    report = []
    for i, ym in enumerate(months):
        batch = staged(curate_order_lines(monthly.where(F.col("month") == ym)), "monthly-batch")
        stored = spark.table(table)
        checks = evaluate_rules({"order_lines": batch},
                                [TableRules("order_lines", not_null=rules.not_null,
                                            fixed_length=rules.fixed_length, primary_key=rules.primary_key)])
        clash = (batch.select("order_id", "sku_id")
                 .join(stored.select("order_id", "sku_id"), ["order_id", "sku_id"], "left_semi")
                 .agg(F.count(F.lit(1)).alias("n")))
        bad = checks.agg(F.sum("violations")).first()[0] + clash.first()["n"]
        entry = {"batch": i + 1, "month": ym, "violations": int(bad), "appended": bad == 0}
        report.append(entry)
        if bad:
            log.warning("monthly append stopped at %s: %d violations", ym, bad)
            break
        write_bucketed(batch, table, key, key, buckets, mode="append")
    report_table = f"{table[:-1]}_report`" if table.endswith("`") else f"{table}_report"
    (spark.createDataFrame(report, "batch int, month string, violations bigint, appended boolean").coalesce(1)
     .write.format("parquet").saveAsTable(report_table))
    return report


# ---------------------------------------------------------------- queries over a data folder

def curated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curated row per (order_id, sku_id), first non-NULL values in export order."""
    return curate_order_lines(read_raw(spark, data_dir, "order_lines"))


def curated_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curated users row per user_id with its first non-NULL membership flag."""
    return curate_shoppers(read_raw(spark, data_dir, "shoppers"))


def curated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery rows projected to order, package and ship-out time."""
    return curate_deliveries(read_raw(spark, data_dir, "deliveries"))


def curated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clicks without the signed-out placeholder user."""
    return curate_clicks(read_raw(spark, data_dir, "click_log"))


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared rule over the curated tables as built."""
    tables = curated_tables(spark, data_dir)
    # Five rules read the curated lines; they are built once.
    return rule_violations(tables | {"order_lines": staged(tables["order_lines"], "rule-lines")})


def orphan_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw package rows whose order has no order line (reported, never removed)."""
    packages = read_raw(spark, data_dir, "deliveries")
    orders = read_raw(spark, data_dir, "order_lines").select("order_id").distinct()
    return packages.join(orders, "order_id", "left_anti")


def curated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and atomically publish the four curated tables."""
    return load_curated(spark, curated_tables(spark, data_dir), default_store(spark))


def exports_by_load(spark: SparkSession, data_dir: str, names: list[str]) -> Iterator[tuple[int, dict[str, DataFrame]]]:
    """The load numbers of some exports in ascending order, each with its own rows of every export.

    The exports are first stored in a folder per load, so a load reads only its own.
    """
    exports = {}
    for name in names:
        folder = run_dir(spark, name.replace("_", "-"))
        rows = read_raw(spark, data_dir, name)
        rows.hint("rebalance", "load_no").write.partitionBy("load_no").parquet(folder)
        exports[name] = spark.read.schema(rows.schema).parquet(folder)
    numbers = {r[0] for df in exports.values() for r in df.select("load_no").distinct().collect()}  # one per load
    for number in sorted(numbers):
        yield number, {name: df.where(F.col("load_no") == number) for name, df in exports.items()}


def curated_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export in turn, then show which load readers see, its row counts and when it was written."""
    folder = run_dir(spark, "loads")
    store = CuratedStore(posixpath.basename(folder).replace("-", "_"), folder)
    for number, rows in exports_by_load(spark, data_dir, ["export_lines", "export_packages", "export_clicks", "export_users"]):
        load_curated(spark, {"order_lines": curate_order_lines(rows["export_lines"]), "deliveries": curate_deliveries(rows["export_packages"]),
                             "clicks": curate_clicks(rows["export_clicks"]), "users": curate_shoppers(rows["export_users"])}, store, number)
    return store.published(spark).select("table_name", "version", "row_count", "written_at")


def curated_monthly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated order lines appended month by month to a new stored table."""
    store = default_store(spark)
    store.ensure(spark)
    table = store.name(f"monthly_lines_{uuid.uuid4().hex[:12]}")
    append_by_month(spark, read_raw(spark, data_dir, "order_lines"), table)
    return spark.table(table).select(*CURATED_LINE_COLUMNS)


def order_lines_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First whole raw row per (order_id, sku_id) in export order."""
    return first_row(read_raw(spark, data_dir, "order_lines"), ["order_id", "sku_id"])


# The three reports run as Spark SQL over the curated tables, passed in as
# DataFrames ({lines}, {users}); both front ends reach the same Catalyst plan.
USERS_BY_MEMBERSHIP_SQL = """
SELECT plus, COUNT(*) AS num_users
FROM {users}
GROUP BY plus
"""

TOP_ORDERS_SQL = """
SELECT order_value, user_id, order_id
FROM (SELECT order_id, SUM(quantity * final_unit_price) AS order_value, MIN(user_id) AS user_id
      FROM {lines}
      GROUP BY order_id) AS orders
ORDER BY order_value DESC NULLS LAST, order_id ASC
LIMIT {k}
"""

ORDER_VALUE_BY_MEMBERSHIP_SQL = """
SELECT u.plus, AVG(o.order_value) AS average_order_value
FROM (SELECT order_id, SUM(quantity * final_unit_price) AS order_value, MIN(user_id) AS user_id
      FROM {lines}
      GROUP BY order_id) AS o
JOIN {users} AS u ON o.user_id = u.user_id
GROUP BY u.plus
"""


def users_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated users per membership flag value, out-of-domain values and NULL included."""
    users = curate_shoppers(read_raw(spark, data_dir, "shoppers"))
    return spark.sql(USERS_BY_MEMBERSHIP_SQL, users=users)


def top_orders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k curated orders of highest value (ties by order_id); a top-k, not a full sort."""
    lines = curate_order_lines(read_raw(spark, data_dir, "order_lines"))
    return spark.sql(TOP_ORDERS_SQL, lines=lines, k=int(k))


def order_value_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean curated order value by the buyer's membership flag (buyers with a profile only)."""
    lines = curate_order_lines(read_raw(spark, data_dir, "order_lines"))
    users = curate_shoppers(read_raw(spark, data_dir, "shoppers"))
    return spark.sql(ORDER_VALUE_BY_MEMBERSHIP_SQL, lines=lines, users=users)


def latest_package_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the package row with the latest arrival (a missing arrival is latest)."""
    return keep_largest(read_raw(spark, data_dir, "deliveries"), ["order_id"], "arr_time")


def clicks_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, their clicks and the mean clicks per user for each membership flag value, NULL included.

    Clicks are counted per user before the join, so a busy user is one row there.
    """
    users = curate_shoppers(read_raw(spark, data_dir, "shoppers"))
    clicks = curate_clicks(read_raw(spark, data_dir, "click_log")).groupBy("user_id").agg(F.count("*").alias("n"))
    return (users.join(clicks, "user_id", "left").groupBy("plus")
            .agg(F.count("*").alias("num_users"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("clicks"))
            .select("*", (F.col("clicks") / F.col("num_users")).alias("average_clicks")))


def credit_clicks(lines: DataFrame, clicks: DataFrame) -> DataFrame:
    """Curated lines with the clicks that led to them: ``clicks``, ``first_click``, ``last_click``.

    A click counts for the next line of its user and SKU at or after it (ties:
    the smallest order_id), however much later. The search runs per day first;
    what finds no line that day is summed to one row per day and moves on to
    the next day with a line. So a busy user and SKU is spread over its days.
    """
    pair = ["user_id", "sku_id"]
    target = F.struct(F.col("order_time").alias("at"), "order_id")
    orders = lines.groupBy(*pair, F.col("order_time").alias("time")).agg(F.min(target).alias("line"))
    seconds = clicks.groupBy(*pair, F.col("request_time").alias("time")).agg(F.count("*").alias("n"))
    events = (orders.unionByName(seconds, allowMissingColumns=True).where("user_id IS NOT NULL AND sku_id IS NOT NULL")
              .withColumn("day", F.to_date("time")))
    later_today = Window.partitionBy(*pair, "day").orderBy(F.desc("time"))
    same_day = events.withColumn("next", F.min("line").over(later_today))
    sums = [F.sum("n").alias("n"), F.min(F.when(F.col("n") > 0, F.col("time"))).alias("first"),
            F.max(F.when(F.col("n") > 0, F.col("time"))).alias("last")]
    today = same_day.where("n > 0 AND next IS NOT NULL").groupBy("sku_id", "next.order_id").agg(*sums)
    open_clicks = F.when(F.col("next").isNull(), F.col("n"))
    days = (same_day.withColumn("n", open_clicks).groupBy(*pair, "day").agg(F.min("line").alias("line"), *sums))
    later_days = Window.partitionBy(*pair).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    moved = (days.withColumn("next", F.min("line").over(later_days)).where("n > 0 AND next IS NOT NULL")
             .select("sku_id", "next.order_id", "n", "first", "last"))
    credits = (today.select("sku_id", "order_id", "n", "first", "last").unionByName(moved).groupBy("order_id", "sku_id")
               .agg(F.sum("n").alias("clicks"), F.min("first").alias("first_click"), F.max("last").alias("last_click")))
    return (lines.select("order_id", "sku_id", "user_id", "order_time").join(credits, ["order_id", "sku_id"], "left")
            .fillna(0, ["clicks"]))


def purchase_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every curated order line, how many clicks led to it, the first and the last."""
    return credit_clicks(curate_order_lines(read_raw(spark, data_dir, "order_lines")),
                         curate_clicks(read_raw(spark, data_dir, "click_log")))
