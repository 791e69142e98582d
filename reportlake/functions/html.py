"""HTML page inspection for logged portal pages.

Pages are tokenized with the standard library's ``html.parser``, which
knows that comments and ``<script>``/``<style>`` text hold no elements,
decodes character references in attribute values, lower-cases tag and
attribute names and copes with missing closing tags. A regular expression
could not tell markup inside a comment or a script from a real element.

Both checks run as Arrow-batched pandas UDFs: one Python call per batch of
pages, with the per-page work a single pass of the tokenizer.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_FIELD = "authenticity_token"
NO_RESULTS_TAG = "p"
NO_RESULTS_CLASS = "no-results-label"
MISSING_TOKEN = "missing token"


class _Found(Exception):
    pass


class _FirstInput(HTMLParser):
    """Stops at the first ``<input>`` whose name attribute equals ``name``."""

    def __init__(self, name: str):
        super().__init__(convert_charrefs=True)
        self.name = name
        self.value: str | None = None
        self.found = False

    def _check(self, tag, attrs):
        if tag != "input":
            return
        values = dict(attrs)
        if values.get("name") == self.name:
            self.found = True
            self.value = values.get("value")
            raise _Found

    handle_starttag = _check
    handle_startendtag = _check


class _ClassMarker(HTMLParser):
    """Stops at the first element with tag ``tag`` whose class list holds
    ``css_class`` as a whole word."""

    def __init__(self, tag: str, css_class: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.css_class = css_class
        self.found = False

    def _check(self, tag, attrs):
        if tag != self.tag:
            return
        for key, value in attrs:
            if key == "class" and value and self.css_class in value.split():
                self.found = True
                raise _Found

    handle_starttag = _check
    handle_startendtag = _check


def first_input_value(html: str | None, name: str = TOKEN_FIELD) -> str | None:
    """The ``value`` of the first ``<input>`` named ``name``, or None when
    there is none or it is missing or empty. Later inputs are not tried."""
    if html is None:
        return None
    parser = _FirstInput(name)
    try:
        parser.feed(html)
        parser.close()
    except _Found:
        pass
    return parser.value or None


def has_marker(html: str | None, tag: str = NO_RESULTS_TAG, css_class: str = NO_RESULTS_CLASS) -> bool | None:
    """True when the page holds an element ``tag`` with class ``css_class``."""
    if html is None:
        return None
    parser = _ClassMarker(tag, css_class)
    try:
        parser.feed(html)
        parser.close()
    except _Found:
        pass
    return parser.found


def input_value(html: Column | str, name: str = TOKEN_FIELD) -> Column:
    """Column of the first matching input's value (see
    :func:`first_input_value`)."""

    @F.pandas_udf(T.StringType())
    def _value(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: first_input_value(h, name), na_action="ignore")

    return _value(F.col(html) if isinstance(html, str) else html)


def page_has_results(html: Column | str, tag: str = NO_RESULTS_TAG, css_class: str = NO_RESULTS_CLASS) -> Column:
    """Column that is false exactly when the page carries the portal's
    no-results marker."""

    @F.pandas_udf(T.BooleanType())
    def _results(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: not has_marker(h, tag, css_class), na_action="ignore")

    return _results(F.col(html) if isinstance(html, str) else html)
