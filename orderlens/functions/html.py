"""Lenient HTML extraction, run per page inside Spark tasks.

The standard library's ``html.parser`` tolerates unclosed tags and broken
markup, which Spark's XML functions do not. The extractors are small helpers
applied to whole pages in Arrow batches by :func:`page_rows`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")
Attributes = list[tuple[str, str | None]]


def attribute_of(attrs: Attributes, name: str) -> str | None:
    """The first value of an attribute; None if it is absent or has no value."""
    return next((value for key, value in attrs if key == name), None)


def has_class(attrs: Attributes, token: str) -> bool:
    return token in (attribute_of(attrs, "class") or "").split()


def parse_leniently(parser: HTMLParser, html: str | None) -> None:
    """Feed a page to a parser; what it found before unreadable markup stays."""
    try:
        parser.feed(html or "")
        parser.close()
    except (AssertionError, ValueError):
        pass


class _ElementFinder(HTMLParser):
    """Collects one attribute of every start tag matching a tag and class token."""

    def __init__(self, tag: str, class_token: str, attribute: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.token, self.attribute = tag.lower(), class_token, attribute.lower()
        self.found: list[str | None] = []

    def handle_starttag(self, tag, attrs):
        if tag == self.tag and has_class(attrs, self.token):
            self.found.append(attribute_of(attrs, self.attribute))

    handle_startendtag = handle_starttag


def find_attribute_values(html: str | None, tag: str, class_token: str, attribute: str) -> list[str | None]:
    """Attribute values (None where absent) of matching elements, in document order."""
    finder = _ElementFinder(tag, class_token, attribute)
    parse_leniently(finder, html)
    return finder.found


class _PostFinder(HTMLParser):
    """Collects the id, title, text and written time of every post of a forum page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.posts: list[dict] = []
        self.open: dict[str, list[str]] = {}  # fields that the next characters belong to

    def _begin(self, field: str) -> None:
        """Collect the characters of a field from here on, if the post has none of it yet."""
        if self.posts and field not in self.posts[-1]:
            self.posts[-1][field] = self.open[field] = []

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.open.clear()
            if has_class(attrs, "post"):
                self.posts.append({"post_id": attribute_of(attrs, "id")})
            if has_class(attrs, "post-body"):
                self._begin("text")
        elif tag == "a":
            self.open.pop("title", None)
            self._begin("title")
        elif tag == "span" and self.posts and has_class(attrs, "post-timeago"):
            self.posts[-1].setdefault("raw_datetime", attribute_of(attrs, "data-datetime"))

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag == "div":
            self.open.clear()
        elif tag == "a":
            self.open.pop("title", None)

    def handle_data(self, data):
        for pieces in self.open.values():
            pieces.append(data)


def find_posts(html: str | None) -> list[tuple[int, str | None, str | None, str | None, str | None]]:
    """Position (from 1), id, title, text and time attribute of each post; None where a post lacks one.

    A post reaches from a ``div`` of class ``post`` to the next. Its title is its
    first link, its text the first ``div`` of class ``post-body`` up to any other
    ``div`` tag. White space is reduced to single spaces.
    """
    finder = _PostFinder()
    parse_leniently(finder, html)

    def plain(pieces: list[str] | None) -> str | None:
        return None if pieces is None else WHITE_SPACE.sub(" ", "".join(pieces)).strip(" ")

    return [(position, post["post_id"], plain(post.get("title")), plain(post.get("text")), post.get("raw_datetime"))
            for position, post in enumerate(finder.posts, 1)]


def page_rows(pages: DataFrame, keys: list[str], html_col: str, extract: Callable[[str | None], list[tuple]],
              fields: dict[str, str]) -> DataFrame:
    """One row per tuple that ``extract`` finds in a page, after the page's key columns.

    ``fields`` names the tuple's values and their types (``int`` or ``string``).
    Pages are parsed where they lie, one Arrow batch at a time; only the key
    columns and the extracted values leave the Python worker.
    """
    arrow_types = {"int": pa.int32(), "string": pa.string()}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, values) for row, html in enumerate(batch[html_col].to_pylist()) for values in extract(html)]
            rows = pa.array([row for row, _ in found], pa.int32())
            values = [pa.array([v[i] for _, v in found], arrow_types[kind]) for i, kind in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([*(batch[k].take(rows) for k in keys), *values], names=[*keys, *fields])

    key_ddl = [f"`{k}` {pages.schema[k].dataType.simpleString()}" for k in keys]
    return pages.select(*keys, html_col).mapInArrow(parse, ", ".join([*key_ddl, *(f"`{f}` {kind}" for f, kind in fields.items())]))


def element_attribute_rows(pages: DataFrame, keys: list[str], html_col: str, tag: str, class_token: str,
                           attribute: str, value_name: str = "value") -> DataFrame:
    """One row per matching element of every page: keys, position (from 1), value. Pages without any give none."""
    def extract(html: str | None) -> list[tuple]:
        return list(enumerate(find_attribute_values(html, tag, class_token, attribute), 1))

    return page_rows(pages, keys, html_col, extract, {"position": "int", value_name: "string"})
