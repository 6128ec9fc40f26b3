"""Text helpers for run links and HTML reports, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_encode(text: Column | str) -> Column:
    """Form-encode text: letters, digits and ``_.-~`` kept, space as ``+``,
    every other UTF-8 byte as upper-case ``%XX``.

    Spark's ``url_encode`` keeps ``*`` and encodes ``~``; both are patched.
    """
    encoded = F.url_encode(_col(text))
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def html_escape(text: Column | str) -> Column:
    """Escape ``& < > " '`` for HTML; ``&`` first so nothing is escaped twice."""
    t = _col(text)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        t = F.replace(t, F.lit(raw), F.lit(entity))
    return t


def or_none(value: Column | str) -> Column:
    """Render a missing value as the text ``None``."""
    return F.coalesce(_col(value).cast("string"), F.lit("None"))
