"""Order, customer and delivery metrics over the raw order tables.

These follow pandas semantics where the analyses were first written that way:
NULL group keys are dropped, an all-NULL sum is 0, and joins keep their full
fan-out (a user with two profile rows doubles that user's lines). Fan-out is
never materialised: each side is first reduced to per-key counts and sums, and
the joins combine those weights, so a hot user or SKU is collapsed by map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timecols import elapsed_hours
from orderlens.sources.tables import RAW_SCHEMAS, read_csv, read_raw


def line_cost() -> F.Column:
    """quantity x final_unit_price; NULL when either factor is NULL."""
    return F.col("quantity") * F.col("final_unit_price")


# ---------------------------------------------------------------- DataFrame operators

def order_totals_of(lines: DataFrame) -> DataFrame:
    """Per order: smallest user_id, earliest order_time, raw line count, cost (0 if none counts)."""
    return (lines.groupBy("order_id")
            .agg(F.min("user_id").alias("user_id"), F.min("order_time").alias("order_time"),
                 F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(line_cost()), F.lit(0.0)).alias("order_cost")))


def mean_lines_per_user_of(lines: DataFrame) -> DataFrame:
    per_user = lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(F.avg("n").alias("mean_lines"))


def most_expensive_order_of(lines: DataFrame) -> DataFrame:
    """Every raw line of the costliest order; ties go to the smallest order_id."""
    costs = (lines.groupBy("order_id")
             .agg(F.coalesce(F.sum(line_cost()), F.lit(0.0)).alias("order_cost")))
    # A one-row top-k (TakeOrderedAndProject); the broadcast side is one row.
    top = costs.orderBy(F.desc("order_cost"), F.asc("order_id")).limit(1)
    return lines.join(F.broadcast(top), "order_id").select(*lines.columns, "order_cost")


def max_orders_per_user_of(lines: DataFrame) -> DataFrame:
    per_user = (lines.where(F.col("user_id").isNotNull()).select("user_id", "order_id").distinct()
                .groupBy("user_id").agg(F.count("order_id").alias("orders")))
    return per_user.agg(F.max("orders").cast("bigint").alias("max_orders"))


def approx_orders_per_user_of(lines: DataFrame, log2_size: int = 12) -> DataFrame:
    """Sketched distinct orders per user; a sketch holds few bytes until its user has many orders."""
    return (lines.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log2_size)).alias("orders")))


def _shopper_weights(shoppers: DataFrame) -> DataFrame:
    """Per user: profile rows and profile rows with a known user_level."""
    return (shoppers.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("profiles"), F.count("user_level").alias("leveled")))


def user_coverage_of(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Share of left-joined (line, profile) rows whose profile has a user_level."""
    per_user = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    w = per_user.join(_shopper_weights(shoppers), "user_id", "left")
    out = w.agg(F.sum(F.col("n_lines") * F.coalesce(F.col("profiles"), F.lit(1))).alias("joined_rows"),
                F.sum(F.col("n_lines") * F.coalesce(F.col("leveled"), F.lit(0))).alias("covered_rows"))
    return _with_pct(out)


def _with_pct(df: DataFrame) -> DataFrame:
    return df.select(F.coalesce(F.col("joined_rows"), F.lit(0)).cast("bigint").alias("joined_rows"),
                     F.coalesce(F.col("covered_rows"), F.lit(0)).cast("bigint").alias("covered_rows"),
                     F.try_divide(F.col("covered_rows") * 100.0, F.col("joined_rows")).alias("coverage_pct"))


DEMOGRAPHICS = ("gender", "age", "marital_status", "education")


def price_by_demographic_of(lines: DataFrame, shoppers: DataFrame,
                            dimensions: tuple[str, ...] = DEMOGRAPHICS) -> DataFrame:
    """Mean unit price of joined lines per non-NULL level of each dimension.

    Each profile row repeats all of its user's lines, so a user's price sum
    and price count are computed once and weighted per profile row.
    """
    per_user = (lines.groupBy("user_id")
                .agg(F.sum("final_unit_price").alias("price_sum"), F.count("final_unit_price").alias("price_n")))
    joined = shoppers.select("user_id", *dimensions).join(per_user, "user_id")
    levels = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level"))
                       for d in dimensions])
    stacked = joined.select(F.explode(levels).alias("_d"), "price_sum", "price_n") \
                    .select("_d.dimension", "_d.level", "price_sum", "price_n") \
                    .where(F.col("level").isNotNull())
    return (stacked.groupBy("dimension", "level")
            .agg(F.try_divide(F.sum("price_sum"), F.sum("price_n")).alias("mean_price")))


def _order_line_weights(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per order: rows of the lines-left-join-profiles join (lines x max(1, profiles))."""
    per_user_order = lines.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    prof = shoppers.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"))
    return (per_user_order.join(prof, "user_id", "left")
            .groupBy("order_id")
            .agg(F.sum(F.col("n_lines") * F.coalesce(F.col("profiles"), F.lit(1))).alias("w")))


def _package_weights(packages: DataFrame) -> DataFrame:
    return (packages.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("pkg_rows"), F.count("package_id").alias("pkg_ids")))


def delivery_coverage_of(lines: DataFrame, shoppers: DataFrame, packages: DataFrame,
                         how: str = "inner") -> DataFrame:
    """Share of lines x profiles x packages rows with a package.

    ``how='inner'`` keeps only orders with packages, as the original analysis
    did (so the share is 100 unless a package id is NULL); ``how='left'``
    keeps lines without packages once, with no package.
    """
    w = _order_line_weights(lines, shoppers)
    p = _package_weights(packages)
    if how == "inner":
        j = w.join(p, "order_id")
        rows = F.col("w") * F.col("pkg_rows")
    elif how == "left":
        j = w.join(p, "order_id", "left")
        rows = F.col("w") * F.greatest(F.coalesce(F.col("pkg_rows"), F.lit(0)), F.lit(1))
    else:
        raise ValueError("how must be 'inner' or 'left'")
    out = j.agg(F.sum(rows).alias("joined_rows"),
                F.sum(F.col("w") * F.coalesce(F.col("pkg_ids"), F.lit(0))).alias("covered_rows"))
    return _with_pct(out)


def packages_per_order_of(lines: DataFrame, shoppers: DataFrame, packages: DataFrame,
                          distinct: bool = False) -> DataFrame:
    """Mean joined rows per order (default), or mean distinct packages per order."""
    if distinct:
        orders = lines.select("order_id").distinct()
        per_order = (packages.groupBy("order_id").agg(F.count_distinct("package_id").alias("n"))
                     .join(orders, "order_id", "left_semi"))
        return per_order.agg(F.avg("n").alias("mean_packages"))
    w = _order_line_weights(lines, shoppers)
    p = _package_weights(packages)
    per_order = w.join(p, "order_id").select((F.col("w") * F.col("pkg_rows")).alias("n"))
    return per_order.agg(F.avg("n").alias("mean_packages"))


def shipping_hours_by_city_level_of(lines: DataFrame, shoppers: DataFrame, packages: DataFrame) -> DataFrame:
    """Mean ship-out-to-arrival hours per buyer city level over the weighted join."""
    per_user_order = lines.groupBy("order_id", "user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    prof = (shoppers.where(F.col("city_level").isNotNull())
            .groupBy("user_id", "city_level").agg(F.count(F.lit(1)).alias("profiles")))
    w = (per_user_order.join(prof, "user_id")
         .groupBy("order_id", "city_level").agg(F.sum(F.col("n_lines") * F.col("profiles")).alias("w")))
    hours = elapsed_hours("ship_out_time", "arr_time")
    p = packages.groupBy("order_id").agg(F.sum(hours).alias("h_sum"), F.count(hours).alias("h_n"))
    j = w.join(p, "order_id")
    return (j.groupBy("city_level")
            .agg(F.try_divide(F.sum(F.col("w") * F.col("h_sum")), F.sum(F.col("w") * F.col("h_n")))
                 .alias("mean_hours")))


# ---------------------------------------------------------------- queries over a data folder

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, raw line count, buyer and time of every raw order."""
    t = order_totals_of(read_raw(spark, data_dir, "order_lines"))
    return t.select("order_id", "user_id", "order_time", "lines", "order_cost")


def mean_lines_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw order lines per user (lines, not SKUs or units)."""
    return mean_lines_per_user_of(read_raw(spark, data_dir, "order_lines"))


def most_expensive_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines of the order with the highest total cost, with that cost."""
    return most_expensive_order_of(read_raw(spark, data_dir, "order_lines"))


def max_orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of distinct orders placed by one user."""
    return max_orders_per_user_of(read_raw(spark, data_dir, "order_lines"))


def approx_orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders per user, for quick profiling at scale."""
    return approx_orders_per_user_of(read_raw(spark, data_dir, "order_lines"))


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw order lines that find a profile with a known user level."""
    return user_coverage_of(read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "shoppers"))


def price_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price by each level of gender, age, marital status and education."""
    return price_by_demographic_of(read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "shoppers"))


def _three(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_raw(spark, data_dir, "order_lines"), read_raw(spark, data_dir, "shoppers"),
            read_raw(spark, data_dir, "deliveries"))


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines x profiles x packages rows with a package, inner join."""
    return delivery_coverage_of(*_three(spark, data_dir), how="inner")


def delivery_coverage_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of joined order-line rows that have any package, keeping lines without one."""
    return delivery_coverage_of(*_three(spark, data_dir), how="left")


def packages_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rows per order of the lines x profiles x packages inner join."""
    return packages_per_order_of(*_three(spark, data_dir))


def packages_per_order_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distinct packages per order among orders with lines and packages."""
    return packages_per_order_of(*_three(spark, data_dir), distinct=True)


def shipping_hours_by_city_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ship-out-to-arrival hours by the buyer's city level, join-weighted."""
    return shipping_hours_by_city_level_of(*_three(spark, data_dir))


def daily_orders_of(lines: DataFrame) -> DataFrame:
    """Per calendar date of each order's earliest order_time: orders, raw lines, buyers, cost."""
    totals = order_totals_of(lines)
    return (totals.groupBy(F.to_date("order_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("bigint").alias("lines"),
                 F.count_distinct("user_id").alias("buyers"), F.sum("order_cost").alias("order_cost")))


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order series from the raw lines: orders, lines, distinct buyers and total cost."""
    return daily_orders_of(read_raw(spark, data_dir, "order_lines")).where(F.col("date").isNotNull())


def merged_sales_of(lines: DataFrame, shoppers: DataFrame, packages: DataFrame) -> DataFrame:
    """Lines with their buyer's profile, if any, and every package of their order; all matches are kept."""
    merged = lines.drop("row_seq").join(shoppers.drop("row_seq"), "user_id", "left").join(packages, "order_id")
    first = [c for c in lines.columns if c != "row_seq"]
    return merged.select(*first, *[c for c in merged.columns if c not in first])


def merged_sales_from_csv(spark: SparkSession, csv_dir: str, line_breaks: str = "quoted") -> DataFrame:
    """The merged sales table from the CSV exports order_lines.csv, shoppers.csv and deliveries.csv.

    Exports whose values hold no line breaks (``none``) or ``escaped`` ones are read in pieces by many tasks.
    """
    return merged_sales_of(*[read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], line_breaks=line_breaks)
                             for name in ("order_lines", "shoppers", "deliveries")])
