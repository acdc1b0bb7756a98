"""Forum pages and job payloads, against hand cases and independent parses."""

import datetime as dt
import json
import math
import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.functions.html import find_attribute_values
from orderlens.functions.timecols import parse_written_local_time
from orderlens.plans import jobs
from orderlens.sources.payloads import decode_payloads, is_complete_object, to_double

from .compare import spark_pdf

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)
PAGE_DDL = "company string, page int, html string, fetched_at timestamp_ntz"


def test_class_token_and_attribute_rules():
    html = ('<div><span class="small post-timeago" data-datetime="2024-01-01T23:30:00-05:00">a'
            '<span class="post-timeago-x" data-datetime="1999-01-01T00:00:00">b</span>'
            '<div class="post-timeago" data-datetime="1999-01-01T00:00:00">c</div>'
            "<span class='post-timeago'>no attribute"
            '<SPAN CLASS="muted post-timeago" data-datetime="not a date">d'
            '<span class="reply-timeago" data-datetime="2024-01-01T00:00:00">e</span>')
    assert find_attribute_values(html, "span", "post-timeago", "data-datetime") == [
        "2024-01-01T23:30:00-05:00", None, "not a date"]


def _python_listings(pdf: pd.DataFrame) -> dict:
    """An independent decode of job_payloads with the json module."""
    occ = {}
    for rec in pdf.itertuples(index=False):
        if rec.http_status != 200:
            continue
        try:
            body = json.loads(rec.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        seen = set()
        for job in body.get("jobs") or []:
            if job.get("id") is None:
                continue
            jid = int(job["id"])
            rank = (job.get("data") is not None, rec.fetched_at, rec.response_id)
            cur = occ.setdefault(jid, {"best": None, "responses": set()})
            cur["responses"].add(rec.response_id)
            if cur["best"] is None or rank > cur["best"][0]:
                cur["best"] = (rank, job.get("data"))
            seen.add(jid)
    return occ


def _num(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_listings_match_python_json(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir, os.path.join(os.path.dirname(sf001), "sf0.1")):
        pdf = pd.read_parquet(f"{folder}/job_payloads.parquet")
        expect = _python_listings(pdf)
        got = {r.job_id: r for r in jobs.job_listings(spark, folder).collect()}
        assert set(got) == set(expect)
        for jid, e in expect.items():
            data = e["best"][1] or {}
            r = got[jid]
            assert r.responses == len(e["responses"])
            assert r.title == data.get("title") and r.location == data.get("location")
            for name, key in (("longitude", "longitude"), ("latitude", "latitude"), ("relevance", "relevance")):
                a, b = getattr(r, name), _num(data.get(key))
                assert (a is None and b is None) or math.isclose(a, b), (jid, name, a, b)
            posted = data.get("postedDate")
            if posted:
                want = pd.Timestamp(posted).tz_convert("UTC").tz_localize(None).to_pydatetime()
                assert r.posted_at == want


def test_payload_status_rules(spark):
    # Made-up responses: a good body, a pretty-printed one, a cut-off one, HTML with 502, and a JSON array.
    rows = [(1, None, 1, 1, 200, '{"jobs": [], "totalCount": 3, "filter": {}}', T0),
            (2, None, 1, 1, 200, '{\n  "jobs": [{"id": 5, "data": null}],\n  "totalCount": 1\n}', T0),
            (3, None, 1, 1, 200, '{"jobs": [{"id": 5, "da', T0),
            (4, None, 1, 1, 502, "<html>Bad Gateway</html>", T0),
            (5, None, 1, 1, 200, "[1, 2]", T0)]
    df = spark.createDataFrame(rows, "response_id bigint, request_location string, request_page int, "
                                     "request_limit int, http_status int, body string, fetched_at timestamp_ntz")
    got = {r.response_id: (r.status, r.total_count, r.jobs) for r in decode_payloads(df).collect()}
    assert got == {1: ("ok", 3, 0), 2: ("ok", 1, 1), 3: ("malformed", None, None),
                   4: ("http_error", None, None), 5: ("malformed", None, None)}


def test_listing_page_ranks_and_facets(spark, sf001):
    page = spark_pdf(jobs.job_listing_page(spark, sf001))
    listings = spark_pdf(jobs.job_listings(spark, sf001))
    pub = listings[(listings.location == jobs.DEFAULT_LOCATION) & (~listings.is_internal.astype("boolean").fillna(True))]
    pub = pub.assign(_null=pub.relevance.isna()).sort_values(["_null", "relevance", "job_id"]).head(100)
    assert page["job_id"].tolist() == pub["job_id"].tolist()
    assert page["rank"].tolist() == list(range(1, len(pub) + 1))
    facets = spark_pdf(jobs.job_facets(spark, sf001))
    assert set(facets["facet"]) <= {"experienceLevels", "locations"}
    assert facets.groupby(["facet", "position", "field"]).size().max() == 1


SPAN_TAG = re.compile(r"<span\b([^>]*)>", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
ISO_WRITTEN = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$")


def _brute_post_times(company, page, html):
    """Post-time spans found by a plain tag scan, numbered in document order."""
    out = []
    for tag in SPAN_TAG.finditer(re.sub(r"<!--.*?-->", "", html, flags=re.DOTALL)):
        attrs = {}
        for m in ATTRIBUTE.finditer(tag.group(1)):
            attrs.setdefault(m.group(1).lower(), next(v for v in m.groups()[1:] if v is not None))
        if "post-timeago" not in attrs.get("class", "").split():
            continue
        raw = attrs.get("data-datetime")
        when = None
        if raw is not None and ISO_WRITTEN.match(raw):
            try:
                when = dt.datetime.fromisoformat(raw[:19])
            except ValueError:
                when = None
        out.append((company, page, len(out) + 1, raw, when))
    return out


@pytest.mark.parametrize("page,limit,ascending,internal", [(1, 100, True, False), (2, 7, True, False),
                                                           (3, 5, False, True), (50, 10, True, False)])
def test_later_pages_follow_the_full_ranking(spark, sf001, page, limit, ascending, internal):
    listings = jobs.job_listings(spark, sf001)
    got = spark_pdf(jobs.listing_page_of(listings, jobs.DEFAULT_LOCATION, page, limit, ascending, internal))
    pdf = spark_pdf(listings)
    rows = pdf[pdf.location == jobs.DEFAULT_LOCATION]
    if not internal:
        rows = rows[~rows.is_internal.astype("boolean").fillna(True)]
    rel = rows.relevance if ascending else -rows.relevance
    ranked = rows.assign(_null=rows.relevance.isna(), _key=rel).sort_values(["_null", "_key", "job_id"])
    want = ranked.iloc[(page - 1) * limit: page * limit]
    assert got["job_id"].tolist() == want["job_id"].tolist()
    assert got["rank"].tolist() == list(range((page - 1) * limit + 1, (page - 1) * limit + 1 + len(want)))


@pytest.mark.parametrize("start,stop", [(1, 10), (4990, 5030), (9995, 10005), (20001, 20100)])
def test_rank_slice_matches_a_full_sort(spark, start, stop):
    # Made-up rows: a third share one key value, some keys are NULL; the unique id breaks ties.
    rows = spark.range(20000).select(
        F.col("id").alias("job_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0.5)).when(F.col("id") % 11 == 0, F.lit(None))
         .otherwise((F.col("id") * 7919 % 1000) / 1000.0).alias("relevance"))
    order = [F.col("relevance").asc_nulls_last(), F.asc("job_id")]
    got = [(r.rank, r.job_id) for r in jobs.rank_slice(rows, order, start, stop).orderBy("rank").collect()]
    pdf = spark_pdf(rows)
    ranked = pdf.assign(_null=pdf.relevance.isna()).sort_values(["_null", "relevance", "job_id"])
    ids = ranked["job_id"].tolist()[start - 1: stop]
    assert got == list(zip(range(start, start + len(ids)), ids))


def test_deep_pages_keep_rows_and_ranks_together(spark):
    # Made-up listings with every column the ranking reads, enough rows that range boundaries are sampled.
    rows = spark.range(200_000).select(
        F.col("id").cast("string").alias("job_id"), F.lit("X").alias("location"), F.lit(False).alias("is_internal"),
        (F.col("id") * 7919 % 100_003 / 1000.0).alias("relevance"), F.rand(1).alias("longitude"), F.rand(2).alias("latitude"))
    ranked = sorted((i * 7919 % 100_003 / 1000.0, str(i)) for i in range(200_000))
    for page in (3, 1_500):
        got = jobs.listing_page_of(rows, "X", page).orderBy("rank").collect()
        assert [r.job_id for r in got] == [job for _, job in ranked[(page - 1) * 100:page * 100]]


def test_only_one_whole_json_object_is_ok(spark):
    # Made-up response bodies.
    bodies = ['{"jobs": []}', ' {"jobs": []}\n', '{"jobs": []} <html>', '{"jobs": []} {}', '{"jobs": []}, {}', '[{}]', '{"jobs": [']
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    ok = [bool(r[0]) for r in frame.orderBy("i").select(is_complete_object(F.col("body"))).collect()]
    assert ok == [True, True, False, False, False, False, False]


def test_numbers_and_times_are_read_strictly(spark):
    frame = spark.createDataFrame([("1d",), ("NaN",), ("Infinity",), ("-1.5e2",), ("0.0",)], "t string")
    assert [r[0] for r in frame.select(to_double(F.col("t"))).collect()] == [None, None, None, -150.0, 0.0]
    times = spark.createDataFrame([("2024-03-18T20:20:53Z\n",), ("2024-03-18T20:20:53Z",)], "t string")
    assert [r[0] is None for r in times.select(parse_written_local_time("t")).collect()] == [True, False]
