"""Declared table rules evaluated as Spark jobs.

Each rule returns rows ``(table_name, rule, column_name, violations,
blocking)``. Parquet tables cannot carry CHECK or key constraints, so rules are
counted before a load and decide whether it may be written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "rule", "column_name", "violations", "blocking"]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass
class TableRules:
    """Rules declared for one table."""
    name: str
    not_null: Sequence[str] = ()
    fixed_length: Sequence[str] = ()
    length: int = 10
    domain: dict[str, Sequence[object]] = field(default_factory=dict)
    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()


def table_violations(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """All rule counts of one table, in one pass over it.

    Rows are counted by grouping sets: all together for the column rules, per
    key for the primary key, and per value for each foreign key. So a value with
    many rows is one row when it is looked up among its parents.
    """
    keys = dict.fromkeys([(), *([tuple(rules.primary_key)] if rules.primary_key else []), *((fk.column,) for fk in rules.foreign_keys)])
    columns = list(dict.fromkeys(c for key in keys for c in key))
    number = {key: sum(1 << i for i, c in enumerate(reversed(columns)) if c not in key) for key in keys}  # as in grouping_id

    checks = [("not_null", c, F.col(c).isNull()) for c in rules.not_null]
    checks += [(f"length_{rules.length}", c, F.length(c) != rules.length) for c in rules.fixed_length]
    checks += [("domain", c, ~F.col(c).isin(*allowed)) for c, allowed in rules.domain.items()]
    counts = [F.count("*").alias("_rows"), *(F.count_if(broken).alias(f"_broken{i}") for i, (_, _, broken) in enumerate(checks))]
    if columns:
        grouped = df.groupingSets([[F.col(c) for c in key] for key in keys], *columns).agg(F.grouping_id().alias("_set"), *counts)
    else:
        grouped = df.agg(F.lit(0).alias("_set"), *counts)

    if rules.foreign_keys:
        known = [parents[fk.parent_table].select(F.lit(number[(fk.column,)]).cast("long").alias("_set"),
                                                 F.col(fk.parent_column).cast("string").alias("_value")) for fk in rules.foreign_keys]
        known = reduce(DataFrame.unionByName, known).distinct().withColumn("_known", F.lit(True))
        value = F.coalesce(*(F.when(F.col("_set") == number[key], F.col(key[0]).cast("string")) for key in keys if key))
        grouped = grouped.withColumn("_value", value).join(known, ["_set", "_value"], "left")

    def total(key: tuple[str, ...], count: str, blocking: bool, rule: str, column: str, where: Column = F.lit(True)) -> Column:
        found = F.sum(F.when((F.col("_set") == number[key]) & where, F.expr(count)))
        return F.struct(F.lit(rules.name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        F.coalesce(found, F.lit(0)).cast("bigint").alias("violations"), F.lit(blocking).alias("blocking"))

    rows = [total((), f"_broken{i}", True, rule, column) for i, (rule, column, _) in enumerate(checks)]
    if rules.primary_key:
        rows.append(total(tuple(rules.primary_key), "_rows - 1", True, "primary_key", ",".join(rules.primary_key)))
    rows += [total((fk.column,), "_rows", False, "foreign_key", fk.column, F.col(fk.column).isNotNull() & F.col("_known").isNull())
             for fk in rules.foreign_keys]
    return grouped.agg(F.array(*rows).alias("_counts")).select(F.inline("_counts"))


def evaluate_rules(tables: dict[str, DataFrame], rules: Sequence[TableRules]) -> DataFrame:
    """All rule counts for a set of tables, one row per (table, rule, column). Foreign keys never block."""
    return reduce(DataFrame.unionByName, [table_violations(tables[r.name], r, tables) for r in rules]).select(*RESULT_COLUMNS)
