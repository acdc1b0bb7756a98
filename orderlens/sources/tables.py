"""Declared schemas of the raw tables and readers for Parquet and CSV exports.

Identifiers are always text and timestamps are wall-clock values without a
time zone (``TIMESTAMP_NTZ``). Reading with a declared schema keeps the scan
pruned to the referenced columns and never infers types from the data.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(("order_id", S), ("user_id", S), ("sku_id", S), ("order_time", TS),
                           ("quantity", L), ("final_unit_price", D), ("promise", S), ("row_seq", L)),
    "deliveries": _schema(("order_id", S), ("package_id", S), ("ship_out_time", TS), ("arr_time", TS)),
    "click_log": _schema(("user_id", S), ("sku_id", S), ("request_time", TS), ("received_at", TS)),
    "shoppers": _schema(("user_id", S), ("plus", I), ("gender", S), ("age", S), ("marital_status", S),
                        ("user_level", I), ("education", I), ("purchase_power", I), ("city_level", I),
                        ("row_seq", L)),
    "forum_pages": _schema(("company", S), ("page", I), ("html", S), ("fetched_at", TS)),
    "job_payloads": _schema(("response_id", L), ("request_location", S), ("request_page", I),
                            ("request_limit", I), ("http_status", I), ("body", S), ("fetched_at", TS)),
}
# Successive full exports of a shop; ``load_no`` tells them apart.
RAW_SCHEMAS |= {
    "export_lines": _schema(("load_no", L), *[(f.name, f.dataType) for f in RAW_SCHEMAS["order_lines"]]),
    "export_packages": _schema(("load_no", L), *[(f.name, f.dataType) for f in RAW_SCHEMAS["deliveries"]]),
    "export_clicks": _schema(("load_no", L), ("user_id", S), ("sku_id", S), ("request_time", TS)),
    "export_users": _schema(("load_no", L), ("user_id", S), ("plus", I), ("row_seq", L)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table inside a data folder (local path or URI)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_schema(name: str, *columns: str) -> T.StructType:
    """The declared schema of some columns of a raw table."""
    return T.StructType([RAW_SCHEMAS[name][c] for c in columns])


def escape_line_breaks(text: Column) -> Column:
    """Text on one line: a line feed as ``\\n``, a carriage return as ``\\r`` and a backslash doubled."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape_line_breaks(text: Column) -> Column:
    """The text that :func:`escape_line_breaks` was given."""
    def plain(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")  # doubled backslashes are read first


def _cast_text(column: Column, dtype: T.DataType) -> Column:
    """Cast CSV text to a declared type; timestamps are parsed as wall clock."""
    if isinstance(dtype, T.StringType):
        return column
    value = column.try_cast(dtype)
    return F.when(~F.isnan(value), value) if isinstance(dtype, T.DoubleType) else value


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             timestamp_columns: list[str] | None = None, optional_columns: list[str] | None = None,
             line_breaks: str = "quoted") -> DataFrame:
    """Read a CSV export with a header, binding columns by name, not position.

    Every column is read as text first, so identifiers such as ``0012345e10``
    stay unchanged; declared non-text columns are then cast by name, and
    ``timestamp_columns`` are parsed as timestamps without a zone. Columns of
    the file that the schema does not name are dropped. A named column missing
    from the file is an error unless it is among ``optional_columns``, which
    then come back NULL. Quotes inside quoted text are doubled, quoted text may
    hold commas, and a ``NaN`` number reads as NULL.

    ``line_breaks`` says how values hold line breaks. Where they may stand in
    ``quoted`` text, a file can only be read from its start, by one task. With
    ``none`` or ``escaped`` (see :func:`escape_line_breaks`) every line is a row,
    and a large file is read in pieces by many tasks.
    """
    if line_breaks not in ("quoted", "none", "escaped"):
        raise ValueError("line_breaks must be 'quoted', 'none' or 'escaped'")
    raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
           .option("multiLine", line_breaks == "quoted").csv(path))
    present = {c.lower(): c for c in raw.columns}
    stamps = {c.lower() for c in (timestamp_columns or [])}
    missing = {f.name.lower() for f in schema.fields} - present.keys() - {c.lower() for c in (optional_columns or [])}
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    columns = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        dtype = T.TimestampNTZType() if field.name.lower() in stamps else field.dataType
        if source is None:
            columns.append(F.lit(None).cast(dtype).alias(field.name))
        else:
            text = F.col(f"`{source}`")
            columns.append(_cast_text(unescape_line_breaks(text) if line_breaks == "escaped" else text, dtype).alias(field.name))
    return raw.select(*columns)
