"""Shards of near-equal bytes that keep equal texts together.

Documents with equal text form a group. Karmarkar-Karp differencing deals the
groups to the shards: tasks each combine a bounded bundle of groups into a
partial partition, and tasks then combine the partial partitions the same way,
level by level, until one is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.differencing import combine_partitions, divide
from orderlens.llm.tables import read_table, stored

SHARDS = 16
BUNDLE_GROUPS = 25_000  # groups that one task combines
MERGED_BUNDLES = 1_000  # partial partitions that one task combines
NUMBERED_ROWS = 50_000  # rows that one task numbers


def _shard_of_places(placed: DataFrame, bundles: int, shards: int) -> DataFrame:
    """The shard of each ``place`` of each ``bundle``, from the groups' ``bytes`` there."""
    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        row, _ = pd.factorize(parts["top"], sort=True)
        place = parts["shard"].to_numpy()
        sums = np.zeros((row.max() + 1, shards), dtype=np.int64)
        sums[row, place] = parts["bytes"]
        return parts.assign(merged=combine_partitions(sums)[row, place]).drop(columns="bytes")

    places = stored(placed.groupBy("bundle", "place").agg(F.sum("bytes").alias("bytes"))
                    .select("*", F.col("bundle").alias("top"), F.col("place").alias("shard")), "shard-places")
    while bundles > 1:
        above = F.floor(F.col("top") / MERGED_BUNDLES).cast("int")
        merged = (places.groupBy("top", "shard").agg(F.sum("bytes").alias("bytes")).withColumn("above", above)
                  .groupBy("above").applyInPandas(merge, "top int, shard int, above int, merged int"))
        places = stored(places.join(merged, ["top", "shard"])
                        .select("bundle", "place", "bytes", F.col("above").alias("top"), F.col("merged").alias("shard")), "shard-places")
        bundles = (bundles - 1) // MERGED_BUNDLES + 1
    return places.select("bundle", "place", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document with its ``shard`` and its gapless ``slot`` there.

    ``size`` is the text's UTF-8 bytes plus 1; a NULL text has none and counts
    as equal to an empty one. A group stays in one shard unless it alone
    outweighs an even share of all bytes: then it is cut into parts of at most
    a quarter share, since no balance would be possible otherwise. Rows that
    repeat a doc_id or have none get slots like any other.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")), "shard-sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # At most one row per shard: each of these groups holds more than an even share.
    heavy = (rows.groupBy("digest").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") * shards > F.lit(total))
             .select("digest", F.ceil(F.col("bytes") * shards * 4 / F.lit(max(total, 1))).cast("int").alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts")), F.lit(0)).cast("int")
    dealt = rows.join(F.broadcast(heavy), "digest", "left").withColumn("part", part).drop("parts")

    groups = stored(dealt.groupBy("digest", "part").agg(F.sum("size").alias("bytes")), "shard-groups")
    bundles = groups.count() // BUNDLE_GROUPS + 1

    def combine(bundle: pd.DataFrame) -> pd.DataFrame:
        bundle = bundle.sort_values(["digest", "part"], ignore_index=True)
        return bundle.assign(place=divide(bundle["bytes"].to_numpy(), shards).astype(np.int32))

    placed = stored(groups.withColumn("bundle", F.pmod(F.xxhash64("digest", "part"), F.lit(bundles)).cast("int"))
                    .groupBy("bundle").applyInPandas(combine, "digest binary, part int, bytes long, bundle int, place int"),
                    "shard-bundles")
    shard_of = stored(placed.join(_shard_of_places(placed, bundles, shards), ["bundle", "place"])
                      .select("digest", "part", "shard"), "shard-of-groups")

    blocks = count // (shards * NUMBERED_ROWS) + 1
    located = stored(dealt.join(shard_of, ["digest", "part"])
                     .select("doc_id", "size", "text_crc32", "shard",
                             F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(blocks)).cast("int").alias("block")), "shard-rows")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (located.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (located.withColumn("slot", F.row_number().over(inside) - 1).join(firsts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, balanced by bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
