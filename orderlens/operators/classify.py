"""Indicator features, repeatable splits and confusion tables for classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import staged


def _numeric_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() in
            ("integer", "long", "short", "byte", "double", "float", "decimal")}


def level_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of each column with their vector slot: block, value, slot.

    Slots run block by block in the order of ``columns``; within a block
    numbers ascend by value and text by code point. One row per distinct value.
    """
    numeric = _numeric_columns(df)
    entries = F.array(*[F.struct(F.lit(i).alias("block"), F.col(c).cast("string").alias("value"),
                                 (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("number"))
                        for i, c in enumerate(columns)])
    levels = df.select(F.inline(entries)).where("value IS NOT NULL").distinct()
    local = F.row_number().over(Window.partitionBy("block").orderBy("number", "value"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per column
    offsets = (levels.groupBy("block").agg(F.count("*").alias("size"))
               .select("block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")))
    return (levels.select("block", "value", local.alias("local")).join(offsets, "block")
            .select("block", "value", (F.col("local") + F.col("offset") - 1).cast("int").alias("slot")))


def indicator_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Append an array<double> of one-hot blocks, one block per column.

    A block has a slot per distinct non-NULL value of its column in the
    whole table, ascending; the row's value gets 1.0 and NULL gives all
    zeros. The dictionary of values is stored once and joined.
    """
    levels = staged(level_dictionary(df, columns), "levels")
    # The vector length, a scalar subquery; projected into a column first, since
    # Spark does not allow subqueries inside higher-order functions.
    out = df.withColumn("_total", levels.select(F.count("*").cast("int")).scalar())
    for i, c in enumerate(columns):
        block = levels.where(F.col("block") == i).select(F.col("value").alias(f"_v{i}"), F.col("slot").alias(f"_s{i}"))
        out = out.join(block, F.col(c).cast("string") == F.col(f"_v{i}"), "left")
    slots = F.array(*[F.col(f"_s{i}") for i in range(len(columns))])
    vector = F.transform(F.array_repeat(F.lit(0.0), F.col("_total")),
                         lambda _, i: F.when(F.array_contains(slots, i), F.lit(1.0)).otherwise(F.lit(0.0)))
    return out.select(*df.columns, vector.alias(output))


def hash_fraction(columns: Sequence[str], seed: int) -> Column:
    """A repeatable value in [0, 1) from a row's own values and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000.0


def holdout_split(df: DataFrame, key_columns: Sequence[str], test_fraction: float = 0.25, seed: int = 0,
                  output: str = "split") -> DataFrame:
    """'test' for about ``test_fraction`` of rows, else 'train', independent of partitioning."""
    return df.withColumn(output, F.when(hash_fraction(key_columns, seed) < test_fraction, "test")
                         .otherwise("train"))


def fold_index(key_columns: Sequence[str], folds: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns]), F.lit(folds)).cast("int")


def confusion_counts(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over the full grid of labels seen on either side."""
    counts = pred.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    labels = (pred.select(F.col(actual).alias("l")).union(pred.select(F.col(predicted).alias("l")))
              .where(F.col("l").isNotNull()).distinct())
    label_set = labels.agg(F.array_sort(F.collect_list("l")).alias("ls"))  # one short row
    grid = label_set.select(F.explode("ls").alias(actual), "ls").select(actual, F.explode("ls").alias(predicted))
    return (grid.join(counts, [actual, predicted], "left")
            .select(actual, predicted, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def labelled_matrix(confusion: DataFrame, labels: dict[int, str], column_names: dict[int, str]) -> DataFrame:
    """Wide confusion table: one row per named actual label, one column per named prediction."""
    keep = confusion.where(F.col("actual").isin(*labels) & F.col("predicted").isin(*column_names))
    wide = keep.groupBy("actual").pivot("predicted", list(column_names)).agg(F.sum("n"))
    names = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    grid = confusion.sparkSession.createDataFrame([(k,) for k in labels], "actual int")
    out = grid.join(wide, "actual", "left")
    return out.select(names[F.col("actual")].alias("actual"),
                      *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(v) for k, v in column_names.items()])
