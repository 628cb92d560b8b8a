"""Text expressions: archive line clean-up, entity unescaping and tokens.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_line(col: Column | str) -> Column:
    """Drop one leading byte-order mark and every trailing CR of a line."""
    return F.regexp_replace(
        F.regexp_replace(_c(col), "^" + BYTE_ORDER_MARK, ""), "\r+$", "")


def unescape_entities(col: Column | str) -> Column:
    """Undo the archive's HTML escaping: ``&lt;`` and ``&gt;``, then ``&amp;``.

    The order matters: ``&amp;lt;`` becomes ``&lt;``, not ``<``.
    """
    c = _c(col)
    c = F.replace(c, F.lit("&lt;"), F.lit("<"))
    c = F.replace(c, F.lit("&gt;"), F.lit(">"))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def flatten_newlines(col: Column | str) -> Column:
    """Replace each LF with a space; CR and tab are kept."""
    return F.replace(_c(col), F.lit("\n"), F.lit(" "))


def split_tokens(col: Column | str) -> Column:
    """Split at every single space with the rules of Java's ``split(" ")``.

    Leading and inner empty tokens are kept and trailing ones dropped:
    ``'a  b  '`` gives ``a, '', b``; ``' a'`` gives ``'', a``; the empty
    string gives one empty token and all-space text gives none.  Only the
    space character separates, so tabs and CR stay inside tokens.
    """
    c = _c(col)
    trimmed = F.rtrim(c)
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
