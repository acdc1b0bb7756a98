"""Curated tables, rule checks, the atomic load and the monthly append."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from orderlens.operators.dedup import first_non_null, first_row, keep_largest
from orderlens.plans import curated
from orderlens.plans.curated import CuratedStore, append_by_month, load_curated
from orderlens.sources.tables import RAW_SCHEMAS

LINE_DDL = ("order_id string, user_id string, sku_id string, order_time timestamp_ntz, quantity bigint, "
            "final_unit_price double, promise string, row_seq bigint")
T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_DDL)


def test_first_row_and_first_non_null_differ(spark):
    rows = [("O000000001", "U000000001", "S000000001", T0, None, 5.0, "1", 1),
            ("O000000001", "U000000001", "S000000001", T0, 3, 7.0, "1", 2)]
    df = _lines(spark, rows)
    fr = first_row(df, ["order_id", "sku_id"]).collect()
    assert [(r.quantity, r.final_unit_price) for r in fr] == [(None, 5.0)]
    fn = first_non_null(df, ["order_id", "sku_id"], ["quantity", "final_unit_price"]).collect()
    assert [(r.quantity, r.final_unit_price) for r in fn] == [(3, 5.0)]


def test_curation_is_idempotent(spark, sf001):
    once = curated.curated_order_lines(spark, sf001)
    again = curated.curate_order_lines(once.withColumn("row_seq", F.monotonically_increasing_id())
                                       .withColumn("promise", F.lit(None).cast("string")))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_clicks_keep_null_and_drop_placeholder(spark):
    clicks = spark.createDataFrame([("-", "S1", T0, T0), (None, "S1", T0, T0), ("U000000001", "S1", T0, T0)],
                                   "user_id string, sku_id string, request_time timestamp_ntz, "
                                   "received_at timestamp_ntz")
    kept = sorted((r.user_id or "") for r in curated.curate_clicks(clicks).collect())
    assert kept == ["", "U000000001"]


def test_keep_largest_counts_null_as_largest(spark):
    df = spark.createDataFrame([("A", "P1", 10.0), ("A", "P2", None), ("B", "P3", 1.0), ("B", "P4", 2.0)],
                               "order_id string, package_id string, v double")
    got = {r.order_id: r.package_id for r in keep_largest(df, ["order_id"], "v").collect()}
    assert got == {"A": "P2", "B": "P4"}


def _store(spark):
    return CuratedStore("test_curated_" + tempfile.mkdtemp(prefix="").split("/")[-1].replace("-", "_"),
                        tempfile.mkdtemp(prefix="orderlens-curated-"))


def _valid_tables(spark, quantity):
    # Made-up rows that break no rule.
    lines = _lines(spark, [("O000000001", "U000000001", "S000000001", T0, quantity, 5.0, "1", 1),
                           ("O000000002", "U000000002", "S000000001", T0, 1, 7.0, "1", 2)])
    packages = spark.createDataFrame([("O000000001", "P000000001", T0)],
                                     "order_id string, package_id string, ship_out_time timestamp_ntz")
    clicks = spark.createDataFrame([("U000000001", "S000000001", T0)],
                                   "user_id string, sku_id string, request_time timestamp_ntz")
    users = spark.createDataFrame([("U000000001", 1)], "user_id string, plus int")
    return {"order_lines": curated.curate_order_lines(lines), "deliveries": packages, "clicks": clicks, "users": users}


def test_valid_loads_replace_each_other(spark):
    store = _store(spark)
    for quantity in (3, 4, 5):
        report = {r.table_name: r for r in load_curated(spark, _valid_tables(spark, quantity), store).collect()}
        assert all(r.written for r in report.values()) and len(report) == 4
        assert sorted(r.quantity for r in store.table(spark, "order_lines").collect()) == [1, quantity]
        assert all(store.table(spark, kind).count() == r.row_count for kind, r in report.items())
    stored = [t.name for t in spark.catalog.listTables(store.database) if t.name.startswith("users_v")]
    assert len(stored) == 2


def test_failure_midway_keeps_the_published_tables(spark, monkeypatch):
    store = _store(spark)
    load_curated(spark, _valid_tables(spark, 3), store)
    before = sorted(map(tuple, store.published(spark).collect()))
    write = curated.write_bucketed

    def failing(df, table, *args, **kwargs):
        if "clicks" in table:
            raise OSError("disk full")
        write(df, table, *args, **kwargs)

    monkeypatch.setattr(curated, "write_bucketed", failing)
    with pytest.raises(OSError):
        load_curated(spark, _valid_tables(spark, 9), store)
    assert sorted(map(tuple, store.published(spark).collect())) == before
    assert sorted(r.quantity for r in store.table(spark, "order_lines").collect()) == [1, 3]


def test_rejected_exports_leave_the_last_good_load(spark, sf0001):
    versions = curated.curated_table_versions(spark, sf0001).collect()
    assert len(versions) in (0, 4) and len({r.version for r in versions}) <= 1
    assert all(r.written_at is not None for r in versions)


def test_a_later_process_knows_what_no_reader_needs(spark):
    store = _store(spark)
    seen = []
    for quantity in (1, 2, 3, 4):
        # A new object stands for a new process: it has written none of the tables before.
        later = CuratedStore(store.database, store.location)
        load_curated(spark, _valid_tables(spark, quantity), later)
        seen.append({r.stored_as for r in later.published(spark).collect()})
    assert set(later.superseded(spark)) == seen[0] | seen[1]
    for name in later.superseded(spark):
        spark.sql(f"DROP TABLE {store.name(name)}")
    assert later.superseded(spark) == []
    kept = {t.name for t in spark.catalog.listTables(store.database)} - {"loads", "published"}
    assert kept == seen[2] | seen[3] and later.table(spark, "order_lines").count() > 0


def test_good_and_bad_exports_in_turn(spark, tmp_path):
    # Made-up exports of one order more each; the second has no price, the fourth a plus of 2.
    for name, rows in {
        "export_lines": [(n, f"O{i:09d}", "U000000001", "S000000001", T0, 1, None if n == 2 else 1.5, "1", 10 * n + i)
                         for n in range(1, 5) for i in range(n)],
        "export_packages": [(n, "O000000000", "P000000001", T0, None) for n in range(1, 5)],
        "export_clicks": [(n, user, "S000000001", T0) for n in range(1, 5) for user in ("-", "U000000001")],
        "export_users": [(n, "U000000001", 2 if n == 4 else 1, n) for n in range(1, 5)],
    }.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    versions = curated.curated_table_versions(spark, str(tmp_path)).collect()
    assert sorted((r.table_name, r.version, r.row_count) for r in versions) == [
        ("clicks", 3, 1), ("deliveries", 3, 1), ("order_lines", 3, 3), ("users", 3, 1)]


def test_blocking_rule_writes_nothing(spark, sf0001):
    store = _store(spark)
    good = curated.curated_tables(spark, sf0001)
    # A made-up 9-character user id breaks length_10 on users.
    bad_users = good["users"].unionByName(spark.createDataFrame([("U00000001", 0)], "user_id string, plus int"))
    tables = dict(good, users=bad_users)
    report = load_curated(spark, tables, store).collect()
    assert not any(r.written for r in report)
    assert spark.catalog.listTables(store.database) == []


def test_rule_violations_hand_case(spark):
    lines = _lines(spark, [("O000000001", "U00000001", "S000000001", T0, 1, 1.0, "1", 1)])
    users = spark.createDataFrame([("U000000001", 2), ("U000000001", 0)], "user_id string, plus int")
    packages = spark.createDataFrame([("O000000001", "P000000001", T0), ("O000000001", "P000000001", T0),
                                      ("O000000009", "P000000002", T0)],
                                     "order_id string, package_id string, ship_out_time timestamp_ntz")
    clicks = spark.createDataFrame([("U000000001", "S000000001", T0)],
                                   "user_id string, sku_id string, request_time timestamp_ntz")
    tables = {"order_lines": curated.curate_order_lines(lines), "deliveries": packages, "clicks": clicks,
              "users": users}
    v = {(r.table_name, r.rule, r.column_name): (r.violations, r.blocking)
         for r in curated.rule_violations(tables).collect()}
    assert v[("order_lines", "length_10", "user_id")] == (1, True)
    assert v[("users", "domain", "plus")] == (1, True)
    assert v[("users", "primary_key", "user_id")] == (1, True)
    assert v[("deliveries", "primary_key", "order_id,package_id")] == (1, True)
    assert v[("deliveries", "foreign_key", "order_id")] == (1, False)
    assert v[("clicks", "foreign_key", "user_id")] == (1, False)
    assert v[("order_lines", "not_null", "quantity")] == (0, True)


def test_monthly_append_equals_curated_lines(spark, sf0001):
    store = _store(spark)
    store.ensure(spark)
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    table = store.name("monthly")
    report = append_by_month(spark, raw, table)
    got = spark.table(table).select(*curated.CURATED_LINE_COLUMNS)
    expect = curated.curate_order_lines(raw)
    if all(r["appended"] for r in report):
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    else:
        assert report[-1]["violations"] > 0


def test_monthly_append_stops_at_clashing_batch(spark):
    store = _store(spark)
    store.ensure(spark)
    # Made-up lines: the April batch repeats a key stored with March.
    rows = [("O000000001", "U000000001", "S000000001", T0, 1, 1.0, "1", 1),
            ("O000000001", "U000000001", "S000000001", dt.datetime(2024, 4, 2), 1, 1.0, "1", 2),
            ("O000000003", "U000000001", "S000000001", dt.datetime(2024, 5, 2), 1, 1.0, "1", 3)]
    table = store.name("clash")
    report = append_by_month(spark, _lines(spark, rows), table)
    assert [r["appended"] for r in report] == [True, False]
    assert spark.table(table).count() == 1


def test_monthly_append_stores_every_clean_month(spark):
    store = _store(spark)
    store.ensure(spark)
    # Made-up lines of three months; one line has no order time and belongs to none.
    rows = [(f"O{i:09d}", "U000000001", "S000000001", dt.datetime(2024, 3 + i % 3, 1 + i), i, 1.0, "1", i) for i in range(9)]
    raw = _lines(spark, [*rows, ("O000000099", "U000000001", "S000000001", None, 1, 1.0, "1", 99)])
    table = store.name("months")
    report = append_by_month(spark, raw, table)
    assert [(r["month"], r["appended"]) for r in report] == [("2024-03", True), ("2024-04", True), ("2024-05", True)]
    stored = spark.table(table).select("order_id", "order_time", "quantity").orderBy("order_id").collect()
    assert [tuple(r) for r in stored] == [(r[0], r[3], r[4]) for r in rows]


def test_bucketed_write_splits_a_hot_bucket(spark):
    # A made-up key holding a third of the rows; a small advisory size makes its bucket "large".
    rows = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("v"))
    db = f"bucket_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='orderlens-bucket-')}'")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        curated.write_bucketed(rows, f"{db}.t", ("k",), ("k",), 4)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    stored = spark.table(f"{db}.t")
    file_bucket = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c\d+", 1).cast("int")
    placed = stored.select("k", file_bucket.alias("fb"), F.pmod(F.hash("k"), F.lit(4)).alias("b"),
                           F.input_file_name().alias("f"))
    assert placed.where(F.col("fb").isNull() | (F.col("fb") != F.col("b"))).count() == 0
    hot_files = placed.where("k = 'hot'").select("f").distinct().count()
    assert hot_files > 1
    assert sorted(r.v for r in stored.collect()) == list(range(30000))
    plan = stored.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
