"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are first taken whole
as often as the target holds the source. The rest of the target is a sample in
which a document's chance grows with its length, up to certainty for the
longest: every document draws random odds, divides them by the odds of its
inclusion, and the documents that rank lowest are taken until the words are
reached. One more document, the one that fits best, fills what is left. The
random odds come from a hash of the identifier, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import DOCUMENT_COLUMNS, read_table, stored, word_count

SOURCE_WEIGHTS = (1, 2, 3)  # given to the sources in turn, in code point order
MAX_COPIES = 3              # most copies of a document, on average over its source
RANK_STEPS = 1_024          # steps of the histogram that finds where a sample ends
SEED = 6


def source_targets(sized: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    The targets share out the total size by weight. None exceeds MAX_COPIES
    times its source's size; the excess goes to the others by weight. One row
    per source is ordered here, so this part's size is the number of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.row_number().over(by_name) - 1)
                                                                 % len(SOURCE_WEIGHTS) + 1).cast("int"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * MAX_COPIES).withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at. The words per unit of weight follow from the first source that,
    # with all before it full, still has room.
    in_order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - before) / left)
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level.level") * F.col("weight")).alias("target")))


def _ratio(words: str) -> Column:
    """A number of words over the source's size, NULL for a source without words."""
    return F.try_divide(F.col(words), F.col("source_size").cast("double"))


def _rank(doc_id: Column, share: Column) -> Column:
    """Random odds of the document over the odds of its inclusion ``share``, mapped to 0 (certain) to 1; NULL without a share."""
    chance = (F.pmod(F.xxhash64(doc_id, F.lit(SEED)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = F.try_divide(chance / (1 - chance) * (1 - share), share)
    return odds / (1 + odds)


def _share() -> Column:
    """How likely the sample is to hold a document: in proportion to its size, at most certain."""
    return F.least(F.lit(1.0), F.col("_per_word") * F.col("size"))


def inclusion_per_word(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the ``_per_word`` for which the documents' shares add up to the ``_rest`` words of its plan.

    Documents are counted per size. From the largest size down, those whose share
    would exceed 1 are certain; the others share what these leave.
    """
    counts = _with_plan(sized.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), plan).filter("_rest > 0")
    largest_first = Window.partitionBy("source").orderBy(F.desc("size"))
    words, squares = F.col("n") * F.col("size").cast("double"), F.col("n") * F.col("size").cast("double") ** 2
    larger = F.coalesce(F.sum(words).over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum(squares).over(largest_first.rowsBetween(0, Window.unboundedFollowing))
    rates = counts.withColumn("_per_word", (F.col("_rest") - larger) / others)
    return rates.filter("_per_word * size <= 1").groupBy("source").agg(F.max_by("_per_word", "size").alias("_per_word"))


def sampling_plan(sized: DataFrame) -> DataFrame:
    """Per source: its target, the whole copies of each document, where the sample of the rest ends, and what fills the gap.

    The end is found in a histogram of ranks; only the documents in the step
    where the words are reached are put in order.
    """
    targets = stored(source_targets(sized), "mix-targets")
    whole = (targets.withColumn("_whole", F.coalesce(F.floor(_ratio("target")), F.lit(0)).cast("int"))
             .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size")))
    plan = stored(_with_plan(whole, inclusion_per_word(sized, whole.select("source", "_rest"))), "mix-shares")
    ranked = (_with_plan(sized, plan).withColumn("_rank", _rank(F.col("doc_id"), _share())).filter("_rank is not null")
              .withColumn("_step", F.floor(F.col("_rank") * RANK_STEPS)))
    running = Window.partitionBy("source").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (ranked.groupBy("source", "_step", "_rest").agg(F.sum("size").alias("words"))
             .withColumn("_before", F.coalesce(F.sum("words").over(running), F.lit(0))).filter("_before < _rest"))
    edges = stored(steps.groupBy("source").agg(F.max(F.struct("_step", "_before")).alias("edge"))
                   .select("source", F.col("edge._step").alias("_edge"), F.col("edge._before").alias("_before")), "mix-edges")
    inside = Window.partitionBy("source").orderBy("_rank", "doc_id")
    last = (_with_plan(ranked, edges).filter("_step = _edge")
            .withColumn("_so_far", F.col("_before") + F.sum("size").over(inside)).filter("_so_far <= _rest")
            .groupBy("source").agg(F.max(F.struct("_rank", "doc_id")).alias("_last"), F.max("_so_far").alias("_taken")))
    cut = stored(_with_plan(_with_plan(plan, edges), last), "mix-cuts").withColumn(
        "_gap", F.col("_rest") - F.coalesce("_taken", "_before", F.lit(0)))
    left = _with_plan(sized, cut).filter(F.col("_gap").isNotNull() & ~_sampled() & (F.col("size") < 2 * F.col("_gap")))
    filler = (left.groupBy("source", "doc_id", "_gap").agg(F.sum("size").alias("size")).filter("size < 2 * _gap").groupBy("source")
              .agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")).alias("off"), F.xxhash64("doc_id"), "doc_id")).alias("_filler")))
    return stored(_with_plan(cut, filler), "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join on the source, where NULL is a source of its own."""
    keyed = plan.withColumnRenamed("source", "_source")
    return rows.join(keyed, rows["source"].eqNullSafe(keyed["_source"]), "left").drop("_source")


def _sampled() -> Column:
    """Whether the sample takes a row that carries its source's plan."""
    rank = _rank(F.col("doc_id"), _share())
    step = F.floor(rank * RANK_STEPS)
    return F.coalesce((step < F.col("_edge")) | ((step == F.col("_edge")) & (
        F.struct(rank.alias("_rank"), F.col("doc_id")) <= F.col("_last"))), F.lit(False))


def _copies() -> Column:
    """How often the mix takes a row that carries its source's plan."""
    fills = F.col("_filler").isNotNull() & F.col("doc_id").eqNullSafe(F.col("_filler.doc_id")) & (F.col("size") > 0)
    return F.col("_whole") + (_sampled() | fills).cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, kept apart so that texts are read once."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``documents``.

    Rows that repeat a doc_id within a source are taken or left together if they
    are equally long, and rows with a NULL doc_id likewise. Texts count with all
    their words. Documents without words, also those with a NULL text, count 0
    words and are only taken whole. Columns other than those of ``documents`` are dropped.
    An empty table gives an empty mix.
    """
    rows = docs.select(*DOCUMENT_COLUMNS)
    # Exploding a list of one keeps Spark from counting the words again wherever the size is used.
    counted = rows.withColumn("size", F.explode(F.array(word_count(F.col("text")))))
    mixed = _with_plan(counted, sampling_plan(document_sizes(rows))).withColumn("_copies", _copies()).filter("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*DOCUMENT_COLUMNS)


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    sized = document_sizes(read_table(spark, data_dir, "documents"))
    return _with_plan(sized, sampling_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"), "source")
