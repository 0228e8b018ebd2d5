"""Secrets in texts: known shapes, and strings that pass a battery of randomness tests.

All work is done by native column expressions. Three patterns find assigned
passwords and tokens, access keys and long hexadecimal strings. Any other long
run of key characters is tested against its encoding: are its characters spread
evenly (chi-squared), do high and low characters alternate as by chance (runs),
and are neighbours unrelated (serial correlation)? A string that passes must
also be unlikely as words and numbers: its chance under the letter shares of
prose, over its chance as a random key, bounds the probability that plain text
of its encoding and length is taken for a key. Each string is judged by itself,
whatever else the table holds.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"  # whole runs, as greedy matching leaves no shorter ones
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Encodings in order of choice: what a string may consist of, and the size of the alphabet.
ENCODINGS = (("^[0-9]+$", 10), ("^([0-9a-f]+|[0-9A-F]+)$", 16), ("^([a-z]+|[A-Z]+)$", 26), ("^[A-Z2-7]+$", 32),
             ("^([a-z0-9]+|[A-Z0-9]+)$", 36), ("^[A-Za-z]+$", 52), ("^[A-Za-z0-9]+$", 62), ("", 64))
#: A random string passes if none of its tests deviates by more standard deviations.
MOST_DEVIATION = 3.0
#: Bound on the probability that a string of words and numbers is taken for a key.
FALSE_DISCOVERIES = 0.01
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"
#: Letters of European prose, per mille.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (80, 15, 30, 42, 145, 15, 19, 35, 75, 3, 8, 45, 27, 78, 60, 21, 4, 68, 70, 72, 42, 12, 12, 3, 8, 6)))
#: What long strings of words and numbers consist of.
LOWER, UPPER, DIGITS, SIGNS = 0.80, 0.08, 0.06, 0.06


def match_spans(text: Column, pattern: str, matches: Column) -> Column:
    """``(start, end)`` in code points of ``matches``, all that ``pattern`` finds in ``text``.

    The pieces between the matches give the distances.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        end = start + x["size"]
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))).alias("spans"))

    steps = F.transform(matches, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), F.length(m).alias("size")))
    return F.when(F.size(matches) > 0, F.aggregate(steps, state, step)["spans"]).otherwise(state["spans"])


def plain_share(char: str) -> float:
    """How often words and numbers have this character."""
    if char.isdigit():
        return DIGITS / 10
    if not char.isalpha():
        return SIGNS / 4
    return (LOWER if char.islower() else UPPER) * LETTERS[char.lower()] / sum(LETTERS.values())


def looks_random(token: Column) -> Column:
    """Whether a string passes the three tests of its encoding and is unlikely as words and numbers.

    Text without small letters is read as if it were written in them.
    """
    encoding = F.lit(len(ENCODINGS) - 1)
    for i, (pattern, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
        encoding = F.when(token.rlike(pattern), i).otherwise(encoding)
    held = ("0123456789", "0123456789abcdef", _ALPHABET[36:62], _ALPHABET[36:62] + "234567", "0123456789" + _ALPHABET[36:62],
            _ALPHABET[10:62], _ALPHABET[:62], _ALPHABET)
    gains = [log2(sum(map(plain_share, chars)) / size) for chars, (_, size) in zip(held, ENCODINGS)]
    numbers = lambda xs: F.array(*[F.lit(float(x)) for x in xs])
    bits = F.when(token.rlike("[a-z]"), numbers(-log2(plain_share(c)) for c in _ALPHABET)).otherwise(
        numbers(-log2(plain_share(c.lower())) for c in _ALPHABET))
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    row = F.struct(codes.alias("c"), F.get(numbers(n for _, n in ENCODINGS), encoding).alias("k"), F.get(numbers(gains), encoding).alias("gain"), bits.alias("bits"))
    surprise = lambda t: F.aggregate(t["c"], F.lit(0.0), lambda a, c: a + t["gain"] + F.coalesce(F.get(t["bits"], c - 1), F.lit(0.0)))
    return F.transform(F.array(row), lambda t: (surprise(t) >= -log2(FALSE_DISCOVERIES)) & (_tests(t["c"], t["k"]) <= MOST_DEVIATION))[0]


def _tests(codes: Column, size: Column) -> Column:
    """The largest deviation, in standard deviations, of the three tests of one string."""
    n = F.size(codes).cast("double")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    squares = total(F.transform(F.array_distinct(codes), lambda d: F.pow(F.size(F.filter(codes, lambda c: c == d)).cast("double"), 2.0)))
    uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
    mean = total(F.transform(codes, lambda c: c.cast("double"))) / n
    high = F.size(F.filter(codes, lambda c: c > mean)).cast("double")
    turns = F.size(F.filter(F.transform(codes, lambda c, i: (i > 0) & ((c > mean) != (F.get(codes, i - 1) > mean))), lambda x: x))
    expected = 2 * high * (n - high) / n
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
    runs = F.abs(turns - expected) / spread
    variance = total(F.transform(codes, lambda c: F.pow(c - mean, 2.0)))
    together = total(F.transform(codes, lambda c, i: F.coalesce((c - mean) * (F.get(codes, i + 1) - mean), F.lit(0.0))))
    serial = F.abs(together / F.greatest(variance, F.lit(1e-9)) + 1 / n) * F.sqrt(n)
    return F.greatest(F.abs(uniform), runs, serial)


def _listed(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` the secrets as ``found``: an array of ``start, kind, end``.

    Positions are code points, the end exclusive; kinds count from 0 in the
    order of ``KINDS``; the array is sorted. A null text counts as empty.
    Matches of one kind do not overlap, those of different kinds may; a
    random string that touches a match of another kind is not listed again.
    """
    text = F.coalesce("text", F.lit(""))
    all_of = lambda pattern, group=0: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    df = docs.select("doc_id", text.alias("text")).select("doc_id", "text", all_of(ASSIGN).alias("assign"), all_of(ASSIGN, 1).alias("value"),
                                                          all_of(ACCESS).alias("access"), all_of(HEX).alias("hex"), all_of(LONG).alias("long"))
    kind = lambda spans, no, keep: F.transform(F.filter(spans, keep), lambda s: F.struct(s["start"], F.lit(no).alias("kind"), s["end"]))
    span = lambda pattern, name: match_spans(F.col("text"), pattern, F.col(name))
    df = df.select("doc_id", "value", "long", span(ASSIGN, "assign").alias("assign"), span(ACCESS, "access").alias("access"),
                   span(HEX, "hex").alias("hex"), span(LONG, "long").alias("spots"))
    df = df.select(
        "doc_id", F.array_sort(F.concat(kind("assign", 0, lambda s, i: F.length(F.get("value", i)) >= 6),
                                        kind("access", 1, lambda s: s["end"] - s["start"] >= 20),
                                        kind("hex", 2, lambda s: s["end"] > s["start"]))).alias("base"),
        F.filter("spots", lambda s, i: looks_random(F.get("long", i))).alias("random"))
    apart = F.filter("random", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return df.select("doc_id", "base", F.array_sort(F.concat("base", F.transform(
        apart, lambda t: F.struct(t["start"], F.lit(3).alias("kind"), t["end"])))).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in all documents."""
    count = lambda no: F.size(F.filter("base", lambda s: s["kind"] == no)).cast("long")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
