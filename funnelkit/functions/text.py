"""Free-text matching used to classify markets, products, titles and pages.

Matching is by literal substring (``contains``), never by a regex built from
data, so selections with special characters are safe and the JVM can use a
plain substring search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(c: str | Column, word: str) -> Column:
    """``c`` contains ``word`` ignoring case; null when ``c`` is null."""
    return F.lower(_col(c)).contains(word.lower())


def contains_any(c: str | Column, words: Sequence[str], ignore_case: bool = False) -> Column:
    """``c`` contains at least one of ``words``; null text never matches."""
    if not words:
        raise ValueError("contains_any needs at least one word")
    text = F.lower(_col(c)) if ignore_case else _col(c)
    cond = None
    for w in words:
        term = text.contains(w.lower() if ignore_case else w)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def first_match(
    c: str | Column, rules: Sequence[tuple[str, str]], default: str, ignore_case: bool = True
) -> Column:
    """Label of the first rule whose word ``c`` contains; ``default`` otherwise, null text included."""
    expr = None
    for word, label in rules:
        cond = contains_ci(c, word) if ignore_case else _col(c).contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def strip_word(c: str | Column, word: str) -> Column:
    """Removes every case-sensitive occurrence of ``word``; null stays null."""
    return F.replace(_col(c), F.lit(word), F.lit(""))


def flag_equals(c: str | Column, value: str) -> Column:
    """1 when ``c`` equals ``value``, 0 for another non-null value, null for null."""
    col = _col(c)
    return F.when(col == value, F.lit(1)).when(col.isNotNull(), F.lit(0)).cast("int")


def selection(c: str | Column, values: Sequence[str]) -> Column:
    """A multi-select filter: case-sensitive substring of any chosen value.

    An empty selection keeps every non-null value, as an empty pattern does.
    """
    if not values:
        return _col(c).isNotNull()
    return contains_any(c, values)
