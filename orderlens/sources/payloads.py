"""Landed job-API responses decoded with a declared nested schema.

Leaf values inside a job are declared as text and converted afterwards, so a
coordinate written as ``"-87.6"`` or a number where text was expected never
voids the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JOB_DATA_FIELDS = ["jobId", "title", "location", "experienceLevel", "relevance", "isInternal",
                   "postedDate", "longitude", "latitude"]

# Facet entries are read as maps, because their field names are not fixed.
PAYLOAD_SCHEMA = (
    "jobs array<struct<id: string, data: struct<" + ", ".join(f"{f}: string" for f in JOB_DATA_FIELDS) + ">>>, "
    "totalCount string, "
    "filter struct<experienceLevels: struct<all: array<map<string, string>>>, "
    "locations: struct<all: array<map<string, string>>>>"
)

DECIMAL_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"

FACETS = ("experienceLevels", "locations")


def is_complete_object(body: Column) -> Column:
    """True when the text is one complete JSON object and nothing else (whitespace allowed)."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & alone


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Every response with status ('ok', 'http_error', 'malformed') and its parsed body.

    Adds ``status``, ``parsed`` (NULL unless ok), ``total_count`` and ``jobs``
    (the jobs array length, NULL when absent or not ok).
    """
    body = F.col("body")
    status = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~F.coalesce(is_complete_object(body), F.lit(False)), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    with_status = payloads.withColumn("status", status)
    parsed = F.when(F.col("status") == "ok", F.from_json(body, PAYLOAD_SCHEMA))
    out = with_status.withColumn("parsed", parsed)
    return out.select("*", F.col("parsed.totalCount").try_cast("bigint").alias("total_count"),
                      F.when(F.col("parsed.jobs").isNotNull(), F.size("parsed.jobs")).cast("int").alias("jobs"))


def to_double(text: Column) -> Column:
    """Decimal text or JSON number as double; anything else, also ``NaN`` and ``1d``, NULL (0.0 stays 0.0)."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    return F.lower(F.trim(text)).try_cast("boolean")


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files, one JSON document per file (pretty-printed or not).

    Returns file_name and the parsed columns of the declared schema; files
    that are not one JSON object come back with all fields NULL.
    """
    df = spark.read.schema(PAYLOAD_SCHEMA).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "*")


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose bodies were landed as files ``bodies/<response_id>.json``.

    Their other columns are in the Parquet table ``responses`` of the same folder.
    """
    bodies = spark.read.text(f"{folder}/bodies", wholetext=True, pathGlobFilter="*.json")
    named = F.regexp_extract(F.col("_metadata.file_name"), r"^(-?\d+)\.json$", 1).try_cast("bigint")
    return (spark.read.parquet(f"{folder}/responses")
            .join(bodies.select(named.alias("response_id"), F.col("value").alias("body")), "response_id"))
