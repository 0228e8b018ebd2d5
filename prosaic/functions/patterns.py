"""Word patterns: lists of words in which ``*`` stands for any further characters."""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checked_expression(expression: str) -> str:
    """The regular expression itself; a ``ValueError`` names the fault of one that Spark cannot read. No job starts."""
    try:
        SparkSession.active().sparkContext._jvm.java.util.regex.Pattern.compile(expression)
    except IllegalArgumentException as error:
        raise ValueError(f"invalid pattern {expression!r}: {str(error).splitlines()[0]}") from None
    return expression


def anchored_expression(pattern: str) -> str:
    """A regular expression that matches whole words: ``col*r`` becomes ``^col.*r$``; ``\\*`` is a star itself.

    All other characters stand for themselves. A pattern without any
    character but ``*`` is refused, since every word would match it.
    """
    parts = re.findall(r"\\\*|\*|[^*\\]+|\\", pattern)
    if not any(p != "*" for p in parts):
        raise ValueError(f"pattern {pattern!r} names no word")
    return "^" + "".join(".*" if p == "*" else re.escape("*" if p == r"\*" else p) for p in parts) + "$"


def matches_any(word: Column, patterns: list[str]) -> Column:
    """Whether a word matches one of the patterns.

    Plain words and beginnings (``abandon*``) are looked up in hash sets, one
    for each length; only patterns with a star elsewhere are tried one by one.
    """
    expressions = {p: anchored_expression(p) for p in patterns}
    plain, starts, rest = [], {}, []
    for pattern, expression in expressions.items():
        body = pattern.removesuffix("*")
        if "*" in body or "\\" in body:
            rest.append(expression)
        elif body == pattern:
            plain.append(pattern)
        else:
            starts.setdefault(len(body), []).append(body)
    found = word.isin(plain)
    for length, bodies in starts.items():
        found |= F.substring(word, 1, length).isin(bodies)
    return found | word.rlike(checked_expression("|".join(rest))) if rest else found


def select_words(words: Column, patterns: list[str], keep: bool = True) -> Column:
    """The elements of a word array that match one of the patterns, or with ``keep=False`` the others."""
    return F.filter(words, lambda w: matches_any(w, patterns) if keep else ~matches_any(w, patterns))
