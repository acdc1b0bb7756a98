"""Deduplication with an explicit export-order column.

Distributed files carry no dependable row order, so "first" and "last" are
always defined by an ordering column such as ``row_seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row(df: DataFrame, keys: Sequence[str], order_by: str = "row_seq") -> DataFrame:
    """The whole row with the smallest ``order_by`` per key; values never mix.

    Implemented as ``min_by`` of the full row struct, an aggregate with
    map-side partial aggregation, so a hot key is reduced before the shuffle
    instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("_row")))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]) \
                 .select(*df.columns)


def first_non_null(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   order_by: str = "row_seq") -> DataFrame:
    """Per key and column, the value of the earliest row where it is not NULL.

    Values from different rows may mix (like pandas ``groupby().first()``);
    a column that is NULL in every row of the key stays NULL.
    """
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def keep_largest(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """One row per key: the row with the largest ``value``, NULL counting as largest.

    Computed as the maximum of a (value-is-NULL, value, row) struct, an
    aggregate with map-side partial aggregation, so no key is sorted in one
    task. Among tied rows the one with the largest remaining columns wins,
    which makes the choice repeatable.
    """
    v = F.col(value) if isinstance(value, str) else value
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(v.isNull().alias("_is_null"), v.alias("_v"),
                      F.struct(*[F.col(c) for c in others]).alias("_row"))
    picked = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_best._row.{c}").alias(c) for c in others]) \
                 .select(*df.columns)

