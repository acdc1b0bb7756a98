"""Job listings from landed responses of a public job-listings API.

Responses are decoded once with a declared schema; unusable ones are set
aside with a reason. Listings, facet counts, pages of results and a map
density are then computed from the jobs of the usable responses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.timecols import instant_as_utc_local
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.payloads import FACETS, decode_payloads, read_landed_responses, to_boolean, to_double
from orderlens.sources.tables import read_raw

DEFAULT_LOCATION = "Ashford,North Province,Freeland"


def latest_response(decoded: DataFrame, condition: F.Column) -> DataFrame:
    """The ok response matching ``condition`` with the latest fetch (ties: largest id), or none."""
    ok = decoded.where((F.col("status") == "ok") & condition)
    return ok.orderBy(F.desc("fetched_at"), F.desc("response_id")).limit(1)


def job_occurrences(decoded: DataFrame) -> DataFrame:
    """Every jobs element of every ok response, with its 0-based position."""
    ok = decoded.where(F.col("status") == "ok")
    return ok.select("response_id", "fetched_at", F.posexplode("parsed.jobs").alias("position", "job")) \
             .select("response_id", "fetched_at", F.col("position").cast("int").alias("position"),
                     F.col("job.id").try_cast("bigint").alias("job_id"), F.col("job.data").alias("data"))


def listing_fields(data: str = "data") -> list[F.Column]:
    d = F.col(data)
    return [d["title"].alias("title"), d["location"].alias("location"),
            d["experienceLevel"].alias("experience_level"), to_double(d["relevance"]).alias("relevance"),
            to_boolean(d["isInternal"]).alias("is_internal"),
            instant_as_utc_local(d["postedDate"]).alias("posted_at"),
            to_double(d["longitude"]).alias("longitude"), to_double(d["latitude"]).alias("latitude")]


def listings_of(decoded: DataFrame) -> DataFrame:
    """One row per distinct job id, fields from its freshest occurrence with data.

    An aggregate per job id keeps the data of the occurrence that ranks
    highest by (has data, fetched_at, response_id) and counts distinct
    responses, so a location holding many jobs is not gathered anywhere.
    """
    occ = job_occurrences(decoded).where(F.col("job_id").isNotNull())
    rank = F.struct(F.col("data").isNotNull(), F.col("fetched_at"), F.col("response_id"))
    per_job = occ.groupBy("job_id").agg(F.max_by("data", rank).alias("data"),
                                        F.count_distinct("response_id").alias("responses"))
    return per_job.select("job_id", *listing_fields("data"), F.col("responses").cast("bigint"))


def facets_of(response: DataFrame, facets: tuple[str, ...] = FACETS) -> DataFrame:
    """One row per field of each facet entry: facet, position, field, value."""
    parts = []
    for facet in facets:
        entries = response.select("response_id", F.lit(facet).alias("facet"),
                                  F.posexplode(F.col("parsed.filter")[facet]["all"]).alias("position", "entry"))
        parts.append(entries.select("response_id", "facet", F.col("position").cast("int"),
                                    F.explode("entry").alias("field", "value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facet_counts_of(listings: DataFrame) -> DataFrame:
    """Distinct public jobs per experience level and per location."""
    public = listings.where(F.col("is_internal") == F.lit(False))
    pairs = F.array(F.struct(F.lit("experience_level").alias("facet"), F.col("experience_level").alias("value")),
                    F.struct(F.lit("location").alias("facet"), F.col("location").alias("value")))
    stacked = public.select("job_id", F.explode(pairs).alias("_p")).select("job_id", "_p.facet", "_p.value")
    # Listings hold one row per job_id, so a plain count is the distinct count.
    return (stacked.where(F.col("value").isNotNull()).groupBy("facet", "value")
            .agg(F.count("job_id").alias("doc_count")))


def rank_slice(rows: DataFrame, order: list[F.Column], start: int, stop: int) -> DataFrame:
    """Rows ranked ``start``..``stop`` (1-based, inclusive) in a total order, with a ``rank`` column.

    Rows are range-partitioned on ``order`` (which must end in a unique
    column, so ties split); each range's row count, one row per partition,
    gives the rank its first row has, and only the ranges overlapping the
    wanted ranks are numbered, each within its own task. No task holds more
    than one range, however deep the slice starts. The partitioned rows are
    checkpointed: Spark may draw other range boundaries when it computes them
    again, and counts and rows must come from the same ones.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition, so this window is over at most n rows.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    spans = (sizes.select("_pid", "_n", before.alias("_before"))
             .where((F.col("_before") < stop) & (F.col("_before") + F.col("_n") >= start)))
    picked = ranged.join(F.broadcast(spans), "_pid")
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    numbered = picked.withColumn("rank", (F.col("_before") + local).cast("int"))
    return numbered.where(F.col("rank").between(start, stop)).drop("_pid", "_n", "_before")


def listing_page_of(listings: DataFrame, location: str = DEFAULT_LOCATION, page: int = 1, limit: int = 100,
                    ascending: bool = True, include_internal: bool = False, sort_by: str = "relevance") -> DataFrame:
    """One page of listings for a location, ranked by ``sort_by`` then job_id.

    Pages of any depth are numbered with :func:`rank_slice`, so the rows before
    a page are never gathered.
    """
    rows = listings.where(F.col("location") == location)
    if not include_internal:
        rows = rows.where(F.col("is_internal") == F.lit(False))
    key = F.col(sort_by).asc_nulls_last() if ascending else F.col(sort_by).desc_nulls_last()
    ranked = rank_slice(rows, [key, F.asc("job_id")], (page - 1) * limit + 1, page * limit)
    return ranked.select("rank", "job_id", "relevance", "longitude", "latitude")


def coordinate_density_of(listings: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    have = listings.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    lon = F.floor(F.col("longitude") / cell_degrees).cast("int")
    lat = F.floor(F.col("latitude") / cell_degrees).cast("int")
    return have.groupBy(lon.alias("lon_cell"), lat.alias("lat_cell")).agg(F.count("job_id").alias("jobs"))


# ---------------------------------------------------------------- queries over a data folder

def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_payloads(read_raw(spark, data_dir, "job_payloads"))


def job_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response classified as ok, http_error or malformed."""
    return _decoded(spark, data_dir).select("response_id", "request_location", "request_page", "fetched_at",
                                            "status", "total_count", "jobs")


def job_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot be used, with the reason and body length."""
    d = _decoded(spark, data_dir).where(F.col("status") != "ok")
    return d.select("response_id", "http_status", F.col("status").alias("reason"),
                    F.length("body").alias("body_chars"))


def job_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet entries of the latest generic (no location) query."""
    latest = latest_response(_decoded(spark, data_dir), F.col("request_location").isNull())
    return facets_of(latest)


def job_coordinates(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Coordinates of the jobs on the latest first result page for one location."""
    cond = (F.col("request_location") == location) & (F.col("request_page") == 1)
    latest = latest_response(_decoded(spark, data_dir), cond)
    occ = job_occurrences(latest)
    return occ.select("position", "job_id", to_double(F.col("data")["longitude"]).alias("longitude"),
                      to_double(F.col("data")["latitude"]).alias("latitude"))


def job_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct job seen in any usable response."""
    return listings_of(_decoded(spark, data_dir))


def job_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public listings per experience level and per location, from landed jobs."""
    return facet_counts_of(job_listings(spark, data_dir))


def job_listing_page(spark: SparkSession, data_dir: str, location: str = DEFAULT_LOCATION, page: int = 1,
                     limit: int = 100) -> DataFrame:
    """One page of public listings for a location, by ascending relevance."""
    return listing_page_of(job_listings(spark, data_dir), location, page, limit)


def job_coordinate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct jobs per one-degree map cell."""
    return coordinate_density_of(job_listings(spark, data_dir))


def openings_history_of(decoded: DataFrame) -> DataFrame:
    """Open jobs per date, facet and key from each day's latest generic response, with the change since the day before it."""
    generic = decoded.where((F.col("status") == "ok") & F.col("request_location").isNull())
    latest = (generic.groupBy(F.to_date("fetched_at").alias("date"))
              .agg(F.max_by("parsed", F.struct("fetched_at", "response_id")).alias("parsed")))
    # One row per date.
    dated = latest.withColumn("previous", F.lag("date").over(Window.orderBy("date")))
    entries = reduce(DataFrame.unionByName, [
        dated.select("date", "previous", F.lit(facet).alias("facet"), F.explode(F.col("parsed.filter")[facet]["all"]).alias("entry"))
        for facet in FACETS])
    counts = (entries.where(F.col("entry")["key"].isNotNull())
              .groupBy("date", "previous", "facet", F.col("entry")["key"].alias("key"))
              .agg(F.sum(F.col("entry")["doc_count"].try_cast("bigint")).alias("openings")))
    before = counts.select(F.col("date").alias("previous"), "facet", "key", F.col("openings").alias("earlier"))
    return (counts.join(before, ["previous", "facet", "key"], "left")
            .select("date", "facet", "key", "openings", (F.col("openings") - F.col("earlier")).alias("change")))


def job_openings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Openings per date, facet and key from a folder of landed responses (see ``read_landed_responses``)."""
    return openings_history_of(decode_payloads(read_landed_responses(spark, folder)))
