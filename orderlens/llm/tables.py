"""Reading the corpus tables, and cutting lineage through the shared folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import run_dir
from orderlens.sources.tables import table_path

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
BROADCAST_ROWS = 1_000_000  # rows of a few numbers each, some 50 MB in every executor
BUSY_SHARE = 1_000          # a key is busy when it has more than one in so many rows
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, embeddings, pages) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows under the shared folder and read them back.

    The copy cuts lineage, so a lost executor costs a re-read instead of a
    recomputation, and every later use sees the same rows.
    """
    path = posixpath.join(run_dir(df.sparkSession, purpose), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Mark a stored table of a few numeric columns for a broadcast join when it is counted to be small.

    Texts joined with it are then not shuffled. Larger tables join by a shuffle.
    """
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def join_uneven(rows: DataFrame, facts: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row of numbers per ``key`` in ``facts``, without gathering a busy key's rows.

    ``facts`` counts the rows of each key in column ``count``, ``total`` is the number of all rows. Busy keys
    are few by definition, so they are broadcast and their rows stay where they are; the others are shuffled.
    """
    if total <= BROADCAST_ROWS:
        return rows.join(F.broadcast(facts), key)
    is_busy = F.col(count) * BUSY_SHARE > F.lit(total)
    busy = facts.filter(is_busy)
    others = rows.join(F.broadcast(busy.select(key)), key, "left_anti").join(facts.filter(~is_busy), key)
    return rows.join(F.broadcast(busy), key).unionByName(others)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_array(text: Column) -> Column:
    """Words between ASCII white space; an empty array for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x09-\x0D ]+"))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space, 0 for NULL or blank text."""
    return F.size(word_array(text)).cast("long")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the identifier as text, modulo ``modulus``: a stable fold number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(modulus)
