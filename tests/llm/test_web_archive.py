"""Archives read back through their index, against hashes of the pages."""

import hashlib

from orderlens.llm import web_archive as wa


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "BLOCK_LINES", 3)
    big, urls = "<p>é</p>" * 200, ["http://a.example.org/x?y=1", None, "not a url", "http://[bad", "https://b.example.org:81/ü \n"]
    rows = [(i, urls[i % 5], big if i % 4 == 0 else f"<p>{i}</p>") for i in range(40)] + [(50, "u", None), (-3, "u", ""), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    archive, index = str(tmp_path / "warc"), str(tmp_path / "index")
    listed = wa.write_index(wa.write_archives(pages, archive), index)
    got = {r.page_id: r for r in wa.read_captures(pages, listed, index, archive).collect()}
    assert sorted(got) == sorted(r[0] for r in rows if r[0] is not None)
    for page_id, url, html in rows[:-1]:
        r, payload = got[page_id], (html or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == big and page_id != 36
        assert (r.record_type, r.refers_to) == (("revisit", 36) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    missing = spark.createDataFrame([(999, "http://a.example.org/")], "page_id long, url string")
    assert wa.read_captures(missing, listed, index, archive).count() == 0
    nothing = wa.write_index(wa.write_archives(pages.limit(0), archive), index)
    assert wa.read_captures(pages.limit(0), nothing, index, archive).count() == 0


def test_captures_that_share_page_and_url(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "BLOCK_LINES", 3)
    rows = [(7, "http://a.example.org/", f"<p>{i}</p>") for i in range(8)] + [
        (7, "https://a.example.org/", "s"), (7, None, "n"), (7, "", "e"), (6, "http://a.example.org/", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archive, index = str(tmp_path / "warc"), str(tmp_path / "index")
    listed = wa.write_index(wa.write_archives(pages, archive), index)
    got = [(r.page_id, r.url, r.payload.decode()) for r in wa.read_captures(pages, listed, index, archive).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_keys_reverse_the_host():
    assert wa.capture_key("http://Blog.example.org/a?b", 1).startswith("org,example,blog)/a?b ")
