"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

Each shingle of five words is hashed once. The hash's leading bits name one of
128 bins, and each bin keeps its smallest hash. An empty bin borrows from a
filled one: it tries bins in a random order of its own and takes the first that
is filled, so similar texts borrow alike. Of every bin the low eight bits
are stored; the likeness of two fingerprints is corrected for bits that agree
by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import lower_ascii, read_table, stored, word_array

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
PROBES = 4  # bins that an empty one tries one by one before it ranks all filled bins
LOW = (1 << KEPT_BITS) - 1


def _bin(value: Column) -> Column:
    """Leading bits as a signed number, so that bins follow each other in sorted hashes."""
    return F.shiftright(value, 64 - BIN_BITS)


def with_sketch(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the array of stored bits of every bin; empty for texts without words.

    Words lie between ASCII white space, with A to Z lower-cased. Fewer than
    five words count as one shingle.
    """
    def shingle(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get("_words", i + k) for k in range(1, SHINGLE_WORDS)))

    def tried(number: Column, attempt: int) -> Column:
        return F.try_element_at("_filled", _bin(F.xxhash64(F.lit(attempt), number)))

    def borrowed(number: Column) -> Column:
        ranked = F.transform("_least", lambda h: F.xxhash64(number, _bin(h)).bitwiseAND(~LOW).bitwiseOR(h.bitwiseAND(LOW)))
        return F.array_min(ranked).bitwiseAND(LOW)

    count = F.size("_words")
    shingles = (F.when(count >= SHINGLE_WORDS,
                       F.transform(F.slice("_words", F.lit(1), F.greatest(count - SHINGLE_WORDS + 1, F.lit(0))), shingle))
                .when(count > 0, F.array(F.aggregate("_words", count.cast("long"), lambda all_, w: F.xxhash64(all_, w))))
                .otherwise(F.array().cast("array<bigint>")))
    # Every intermediate column is used more than once below, so Spark computes it once per row and not per element.
    numbers = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
    return (rows.withColumn("_words", F.transform(word_array(lower_ascii(text)), lambda w: F.xxhash64(w)))
            .withColumn("_sorted", F.sort_array(shingles))
            .withColumn("_least", F.filter("_sorted", lambda h, i: (i == 0) | (
                _bin(h) != _bin(F.get("_sorted", F.greatest(i - 1, F.lit(0)))))))
            .withColumn("_filled", F.map_from_arrays(F.transform("_least", _bin),
                                                     F.transform("_least", lambda h: h.bitwiseAND(LOW))))
            .withColumn(name, F.when(F.size("_filled") > 0, F.transform(numbers, lambda b: F.coalesce(
                F.try_element_at("_filled", b), *(tried(b, attempt) for attempt in range(PROBES)), borrowed(b)).cast("smallint"))).otherwise(F.array().cast("array<smallint>")))
            .drop("_words", "_sorted", "_least", "_filled"))


def packed(sketch: Column) -> Column:
    """The stored bits as text, two hexadecimal digits per bin; '' for a text without words."""
    return F.array_join(F.transform(sketch, lambda v: F.substring(F.hex(v.cast("int") + LOW + 1), 2, 2)), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets, from 0 to 1.

    Two texts without words are alike; one without words is like no other.
    """
    equal = F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, same: n + same)
    chance = 1 / (1 << KEPT_BITS)
    return (F.when((F.size(one) == 0) & (F.size(other) == 0), F.lit(1.0)).when((F.size(one) == 0) | (F.size(other) == 0), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))))


def following_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next larger one; the largest is followed by the smallest.

    Identifiers are put in order in ranges, and only the first of each range is
    compared across ranges. Repeated identifiers count once, NULL has no place.
    """
    ranges = stored(docs.select("doc_id").filter("doc_id is not null").distinct().repartitionByRange("doc_id")
                    .withColumn("range", F.spark_partition_id()), "id-ranges")
    across = Window.orderBy("range")  # one row per range
    everything = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first")).select(
        "range", F.coalesce(F.lead("first").over(across), F.min("first").over(everything)).alias("next_first"))
    inside = Window.partitionBy("range").orderBy("doc_id")
    return (ranges.withColumn("next_id", F.lead("doc_id").over(inside)).join(firsts, "range")
            .select("doc_id", F.coalesce("next_id", "next_first").alias("next_id")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, to show how likeness follows an edit.

    The copy's last quarter of characters gives way to the beginning of the
    next document. NULL texts count as empty. Every row counts, also when it
    repeats a doc_id; of rows that share the next doc_id, the first one lends.
    Rows without a doc_id have no next document: they borrow nothing, and
    their ``near_next`` is NULL.
    """
    # A row's place in the stored table tells rows apart whatever their doc_id, without another copy of the texts.
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    docs = read_table(spark, data_dir, "documents").select(place.alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(with_sketch(docs, F.col("text"), "sketch")
                      .select("row", "doc_id", F.char_length("text").cast("long").alias("n_chars"), "sketch"), "sketches")
    follows = stored(following_ids(sketches), "following")
    lenders = (sketches.filter("doc_id is not null").groupBy(F.col("doc_id").alias("next_id"))
               .agg(F.min(F.struct("row", "sketch")).alias("next")))
    own = [F.col("row").alias("for_row"), "doc_id", "n_chars", F.floor(F.col("n_chars") / 4).cast("int").alias("cut"), "sketch"]
    wanted = (follows.join(sketches, "doc_id").join(lenders, "next_id")
              .select(*own, F.col("next.row").alias("next_row"), F.col("next.sketch").alias("next_sketch")))
    # Both joins below take the texts dealt out by row, which Spark shuffles once.
    texts = docs.select("row", "text")
    lent = (texts.join(wanted, F.col("row") == F.col("next_row"))
            .select("for_row", "doc_id", "n_chars", "cut", "sketch", "next_sketch",
                    F.substring(F.col("text"), F.lit(1), F.col("cut")).alias("lent")))
    alone = sketches.filter("doc_id is null").select(
        *own, F.lit(None).cast("array<smallint>").alias("next_sketch"), F.lit("").alias("lent"))
    edited = texts.join(lent.unionByName(alone), F.col("row") == F.col("for_row")).select(
        "doc_id", "n_chars", "sketch", "next_sketch",
        F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), "lent").alias("edited"))
    return with_sketch(edited, F.col("edited"), "edited_sketch").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("sketch")).alias("fingerprint"),
        packed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        F.when(F.col("next_sketch").isNotNull(), likeness(F.col("sketch"), F.col("next_sketch"))).alias("near_next"))
