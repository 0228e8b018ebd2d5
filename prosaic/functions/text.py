"""Text normalisation and tokenising as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word token: letters/digits joined by single inner apostrophe, curly
# apostrophe, dot or hyphen.  Anything else is not part of a word.
WORD_TOKEN = r"[\p{L}\p{N}]+(?:['’.\-][\p{L}\p{N}]+)*"
# A token made only of digits, dots and commas is a number.
NUMBER_TOKEN = r"^[\p{N}.,]+$"
# A maximal run of letters (any script, accents included).
LETTER_RUN = r"\p{L}+"
# Sentence end: a run of terminal marks followed by white space or the end.
SENTENCE_BREAK = r"(?<=[.!?])\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text, lower: bool = True, drop_numbers: bool = True) -> Column:
    """Word tokens of a text in order; punctuation and symbols dropped.

    Number-only tokens are removed when ``drop_numbers``; tokens are
    lower-cased after extraction when ``lower``.  Null text gives null.
    """
    toks = F.regexp_extract_all(_col(text), F.lit(WORD_TOKEN), 0)
    if drop_numbers:
        toks = F.filter(toks, lambda t: ~t.rlike(NUMBER_TOKEN))
    if lower:
        toks = F.transform(toks, lambda t: F.lower(t))
    return toks


def marked_tokens(text, lower: bool = True) -> Column:
    """Word tokens, numbers and single punctuation marks or symbols, in order."""
    toks = F.regexp_extract_all(_col(text), F.lit(WORD_TOKEN + r"|[^\p{L}\p{N}\s]"), 0)
    return F.transform(toks, lambda t: F.lower(t)) if lower else toks


def letter_runs(text, lower: bool = True) -> Column:
    """Maximal letter runs of (lower-cased) text, in order."""
    t = _col(text)
    return F.regexp_extract_all(F.lower(t) if lower else t, F.lit(LETTER_RUN), 0)


def count_letter_runs(text) -> Column:
    """Number of maximal letter runs; 0 for null text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(LETTER_RUN)), F.lit(0)).cast("long")


def has_letter(text) -> Column:
    return F.coalesce(_col(text).rlike(r"\p{L}"), F.lit(False))


def let(value, body) -> Column:
    """``body(v)`` with ``v`` bound to the value of ``value``, computed once.

    Catalyst does not share a sub-expression that is used inside a lambda,
    so an array expression referenced at every position of a ``transform``
    would be rebuilt per element.  Binding it as a lambda variable of a
    one-element ``transform`` evaluates it a single time per row.
    """
    return F.transform(F.array(_col(value)), body).getItem(0)


def _ngrams_of(t: Column, n: int, sep: str) -> Column:
    if n == 1:
        return t
    grams = F.transform(F.sequence(F.lit(1), F.size(t) - n + 1),
                        lambda i: F.array_join(F.slice(t, i, n), sep))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngrams(tokens, n: int, sep: str = "_") -> Column:
    """Adjacent n-grams of a token array joined by ``sep``.

    An array shorter than ``n`` yields an empty array (``sequence`` would
    otherwise count downwards and produce a bogus shorter gram).
    """
    if n == 1:
        return _col(tokens)
    return let(tokens, lambda t: _ngrams_of(t, n, sep))


def ngram_range(tokens, ns=(1, 2), sep: str = "_") -> Column:
    """Concatenation of the n-grams for every n in ``ns``."""
    ns = list(ns)
    if ns == [1]:
        return _col(tokens)
    return let(tokens, lambda t: F.concat(*[_ngrams_of(t, n, sep) for n in ns]))


def item_counts(items) -> Column:
    """Array of ``(term, n)``: each distinct element of an array with its number of occurrences.

    Equal elements stand side by side once the array is sorted, so a row
    needs no memory beyond its own array.
    """
    def runs(s):
        first = F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                         lambda i: (i == 0) | ~F.get(s, i).eqNullSafe(F.get(s, i - 1)))
        counted = let(first, lambda p: F.transform(p, lambda i, k: F.struct(
            F.get(s, i).alias("term"), (F.coalesce(F.get(p, k + 1), F.size(s)) - i).cast("long").alias("n"))))
        return F.when(F.size(s) > 0, counted)
    return let(F.sort_array(_col(items)), runs)


def upper_share(text) -> Column:
    """Share of characters A-Z among all characters (code points)."""
    t = _col(text)
    return F.try_divide(F.regexp_count(t, F.lit("[A-Z]")).cast("double"), F.char_length(t))


def normalise_all_caps(text, threshold: float = 0.4) -> Column:
    """Lower-case a text when more than ``threshold`` of it is A-Z."""
    t = _col(text)
    return F.when(upper_share(t) > threshold, F.lower(t)).otherwise(t)


def pad_punctuation(text) -> Column:
    """Blanks around , : ; ! ? and dot runs, then one blank between marks."""
    padded = F.regexp_replace(_col(text), r"\x20*([,:;!?]|\.+)\x20*", " $1 ")
    return F.regexp_replace(padded, r"(?<=[,:;!?.])  (?=[,:;!?.])", " ")


# English contractions and their expansions.  Irregular forms first; the
# general suffix rules follow.  Straight and curly apostrophes both match.
IRREGULAR_CONTRACTIONS = [
    ("won't", "will not"), ("can't", "can not"), ("shan't", "shall not"),
    ("ain't", "is not"), ("let's", "let us"), ("y'all", "you all"),
]
PRONOUN_IS = ["it", "he", "she", "that", "there", "here", "what", "where", "who", "how"]
SUFFIX_CONTRACTIONS = [("n't", " not"), ("'re", " are"), ("'m", " am"), ("'ll", " will"),
                       ("'ve", " have"), ("'d", " would")]


def expand_contractions(text) -> Column:
    """Expand English contractions (wasn't -> was not), case-insensitively."""
    t = F.regexp_replace(_col(text), "’", "'")
    for short, long_form in IRREGULAR_CONTRACTIONS:
        t = F.regexp_replace(t, r"(?i)\b" + short + r"\b", long_form)
    t = F.regexp_replace(t, r"(?i)\b(" + "|".join(PRONOUN_IS) + r")'s\b", "$1 is")
    for suffix, long_form in SUFFIX_CONTRACTIONS:
        t = F.regexp_replace(t, r"(?i)(\p{L})" + suffix + r"\b", "$1" + long_form)
    return t


def split_contractions(text) -> Column:
    """Lower-case text with contractions as words of their own: can't -> can not, we're -> we are.

    Unlike ``expand_contractions`` it leaves 's alone and treats every other word in n't alike.
    """
    t = F.regexp_replace(F.lower(_col(text)), "’", "'")
    for short, long_form in (("can't", "can not"), ("won't", "will not"), ("shan't", "shall not")):
        t = F.regexp_replace(t, r"(?<![\p{L}\p{N}])" + short + r"(?![\p{L}\p{N}])", long_form)
    for suffix, long_form in SUFFIX_CONTRACTIONS:
        t = F.regexp_replace(t, r"(?<=[\p{L}\p{N}])" + suffix + r"(?![\p{L}\p{N}])", long_form)
    return t


def clean_level(value) -> Column:
    """Attribute level code: null -> NA, drop every u' then every ', prefix _."""
    v = F.coalesce(_col(value), F.lit("NA"))
    v = F.replace(F.replace(v, F.lit("u'"), F.lit("")), F.lit("'"), F.lit(""))
    return F.concat(F.lit("_"), v)


def category_tags(categories) -> Column:
    """Comma-separated category list -> array of normalised tags.

    Lower-case; '-' and ' & ' become '_'; blanks around commas go; remaining
    blanks become '_'; other punctuation inside a tag is removed; empty
    items are dropped.
    """
    c = F.lower(_col(categories))
    c = F.replace(c, F.lit("-"), F.lit("_"))
    c = F.replace(c, F.lit(" & "), F.lit("_"))
    c = F.regexp_replace(c, r"\s*,\s*", ",")
    c = F.trim(c)
    c = F.regexp_replace(c, r"\s+", "_")
    c = F.regexp_replace(c, r"[^\p{L}\p{N}_,]", "")
    return F.filter(F.split(c, ","), lambda x: x != "")


def replace_first(text, pattern: str, replacement: str) -> Column:
    """Replace only the first match of a regular expression."""
    t = _col(text)
    pos = F.regexp_instr(t, F.lit(pattern), F.lit(0))
    matched = F.regexp_extract(t, pattern, 0)
    return F.when(pos > 0, F.overlay(t, F.lit(replacement), pos, F.char_length(matched))).otherwise(t)


def substring_range(text, start: int, end: int) -> Column:
    """Characters start..end inclusive, negative positions count from the end."""
    t = _col(text)
    n = F.char_length(t)
    s = F.lit(start) if start > 0 else n + start + 1
    e = F.lit(end) if end > 0 else n + end + 1
    s = F.greatest(s, F.lit(1))
    return F.when(e >= s, F.substring(t, s, e - s + 1)).otherwise(F.lit(""))


def parse_whole_number(value) -> Column:
    """Trimmed text read as a non-negative whole number; otherwise null."""
    v = F.trim(_col(value))
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast("long"))


def parse_number(value) -> Column:
    """Text read as a number (double); null when it is not numeric."""
    return _col(value).try_cast("double")
