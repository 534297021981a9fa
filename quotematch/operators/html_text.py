"""Markup to text: the text a browser shows, with nothing inserted between elements.

Tags are removed; comments, ``<script>`` and ``<style>`` contents are dropped;
character references are decoded (``&nbsp;`` becomes U+00A0).  The standard
library's ``html.parser`` does the tokenising inside an Arrow-batched pandas UDF;
text without ``<`` or ``&`` is returned unchanged without being parsed.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DROPPED = {"script", "style"}


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.chunks: list[str] = []
        self.skip_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _DROPPED:
            self.skip_depth += 1

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        if tag in _DROPPED and self.skip_depth > 0:
            self.skip_depth -= 1

    def handle_data(self, data):
        if self.skip_depth == 0:
            self.chunks.append(data)


def markup_to_text(markup: str | None) -> str | None:
    """Text content of ``markup`` (see module doc); NULL stays NULL."""
    if markup is None:
        return None
    if "<" not in markup and "&" not in markup:
        return markup
    parser = _TextCollector()
    parser.feed(markup)
    parser.close()
    return "".join(parser.chunks)


@F.pandas_udf(T.StringType())
def _markup_to_text_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(markup_to_text)


def html_to_text(c) -> Column:
    """Column expression: markup stripped as in ``markup_to_text``."""
    return _markup_to_text_udf(F.col(c) if isinstance(c, str) else c)
