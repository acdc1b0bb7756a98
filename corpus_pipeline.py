"""Turns raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, the
sources are mixed to their target weights, and the result is packed into
fixed-length token sequences. Each stage is written to the shared folder and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.mixing import mix_sources
from orderlens.llm.near_duplicates import without_near_duplicates
from orderlens.llm.packing import pack_documents
from orderlens.llm.tables import DOCUMENT_COLUMNS, read_table, stored
from orderlens.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity classifier does not flag."""
    scored = toxicity_scores(docs.select(*DOCUMENT_COLUMNS), read_table(spark, data_dir, "labels"))
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and every other document."""
    return without_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or sampled so that each source comes near its target."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents placed in token sequences."""
    return pack_documents(docs)


STAGES = [("drop_toxic", drop_toxic), ("drop_near_duplicates", drop_near_duplicates), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
