"""Learned decision lists of text quality, in native column expressions.

Every document gets a few statistics. Sequential covering then learns rules
such as "symbols per word above 0.4 and words below 900" from the labelled ones:
a rule grows by the condition that best separates bad from good documents, is
pruned on documents it has not seen, and the ones it covers are set aside
before the next rule grows. The list becomes one conditional expression.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.session import cut_lineage
from prosaic.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
FEATURES = ("symbols_per_word", "capital_share", "exclamations_per_word", "bars_per_word", "repeated_line_share",
            "repeated_word_share", "characters_per_word", "words")
CUTS = 32
MOST_RULES = 12
MOST_CONDITIONS = 3
#: Share of bad documents that a rule must reach among those it covers and has not been grown on.
LEAST_PRECISION = 0.95

Condition = tuple[str, bool, float]  # feature, above the threshold, threshold


def _per(count: Column, whole: str) -> Column:
    return F.coalesce(count / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def text_statistics(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys``, counts and quality features of every text; a null text counts as empty.

    Counts: ``n_words`` (runs other than space and tab to carriage return),
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that repeat an earlier one) and ``n_repeat_words`` (words in
    windows of five words that occur twice or more in the text).
    """
    text = F.coalesce("text", F.lit(""))
    rest = lambda keep: F.length(F.regexp_replace(text, f"[^{keep}]+", "")).cast("long")
    df = docs.select(*keys, F.filter(F.split(text, SPACES, -1), lambda w: w != "").alias("words_"),
                     F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines_"),
                     rest(r"#*$%&|<>").alias("n_symbols"), rest(r"\p{Lu}").alias("capitals"),
                     rest("!").alias("exclamations"), rest("|").alias("bars"))
    df = df.select(*keys, "n_symbols", "capitals", "exclamations", "bars", F.size("lines_").cast("long").alias("n_lines"),
                   (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
                   F.size("words_").cast("long").alias("n_words"),
                   F.length(F.concat_ws("", "words_")).cast("long").alias("word_chars"),
                   F.transform("words_", lambda w: F.xxhash64(w)).alias("hashes_"))
    window = lambda i: F.xxhash64(*[F.get("hashes_", i + k) for k in range(WINDOW)])
    df = df.withColumn("windows_", F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("hashes_") - WINDOW, F.lit(0))), window))).drop("hashes_")
    df = df.withColumn("sorted_", F.when(F.size("windows_") > F.size(F.array_distinct("windows_")), F.sort_array(
        F.transform("windows_", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows_")
    same = lambda x, i: F.coalesce(F.get("sorted_", i)["w"] == x["w"], F.lit(False))
    df = df.withColumn("twice_", F.sort_array(F.transform(F.filter(
        "sorted_", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))).drop("sorted_")
    covered = F.aggregate(F.transform("twice_", lambda x, i: F.least(F.coalesce(F.get("twice_", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0), lambda a, b: a + b)
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("twice_")
    return df.select(*keys, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     _per(F.col("n_symbols"), "n_words").alias("symbols_per_word"), _per(F.col("capitals"), "word_chars").alias("capital_share"),
                     _per(F.col("exclamations"), "n_words").alias("exclamations_per_word"), _per(F.col("bars"), "n_words").alias("bars_per_word"),
                     _per(F.col("n_dup_lines"), "n_lines").alias("repeated_line_share"), _per(F.col("n_repeat_words"), "n_words").alias("repeated_word_share"),
                     _per(F.col("word_chars"), "n_words").alias("characters_per_word"), F.col("n_words").cast("double").alias("words"))


def holds(conditions: list[Condition]) -> Column:
    """Whether all conditions of a rule hold."""
    whole = F.lit(True)
    for feature, above, at in conditions:
        whole &= F.col(feature) > at if above else F.col(feature) <= at
    return whole


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[float, int, Condition | None]:
    """The condition of most information gain, from one count by feature, stretch between cuts and label."""
    stretch = lambda f: F.size(F.filter(F.array(*[F.lit(c) for c in cuts[f]]), lambda c: c < F.col(f)))
    used = [f for f in cuts if cuts[f]]
    counts = rows.select("bad", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), stretch(f).alias("s")) for f in used])).alias("x")).groupBy(
        "x.f", "x.s").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    best: tuple[float, int, Condition | None] = (0.0, 0, None)
    for f in used:
        own = {r.s: (r.bad, r.n - r.bad) for r in counts if r.f == f}
        all_bad, all_good = (sum(v[i] for v in own.values()) for i in (0, 1))
        for i, at in enumerate(cuts[f]):
            low = [sum(own.get(s, (0, 0))[k] for s in range(i + 1)) for k in (0, 1)]
            for above, (bad, good) in ((False, low), (True, [all_bad - low[0], all_good - low[1]])):
                best = max(best, (_gain(bad, good, all_bad, all_good), -good, (f, above, at)), key=lambda x: x[:2])
    return best


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Ordered rules that reject documents, from ``labelled``: the features and ``bad`` (1 or 0).

    All labelled rows take part: two thirds grow the rules, one third prunes
    them. Only counts by feature and threshold reach the driver. Without bad
    rows, or without a rule that is precise enough, the list is empty.
    """
    rows = cut_lineage(labelled.select("bad", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out")))
    steps = [i / CUTS for i in range(1, CUTS)]
    marks = rows.groupBy("bad").agg(*[F.percentile_approx(f, steps, 1000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({float(x) for r in marks for x in r[f] or []}) for f in FEATURES}
    rules: list[list[Condition]] = []
    while any(cuts.values()) and len(rules) < MOST_RULES:
        rule: list[Condition] = []
        grow = rows.filter(~F.col("held_out"))
        while len(rule) < MOST_CONDITIONS:
            gain, minus_good, condition = _best_condition(grow.filter(holds(rule)), cuts)
            if condition is None or gain <= 0:
                break
            rule.append(condition)
            if not minus_good:
                break
        if not rule:
            break
        seen = rows.filter("held_out").agg(*[F.coalesce(F.sum(F.when(holds(rule[:i + 1]), x)), F.lit(0)) for i in range(len(rule))
                                             for x in (F.col("bad"), 1 - F.col("bad"))]).first()
        worth = [(seen[2 * i] - seen[2 * i + 1]) / max(1, seen[2 * i] + seen[2 * i + 1]) for i in range(len(rule))]
        length = worth.index(max(worth)) + 1
        bad, good = seen[2 * length - 2], seen[2 * length - 1]
        if not bad or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(rule[:length])
        rows = rows.filter(~holds(rule[:length]))
    return rules


def decision_list(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a document, from 1; 0 if none does."""
    verdict = F
    for i, rule in enumerate(rules):
        verdict = verdict.when(holds(rule), i + 1)
    return verdict.otherwise(0) if rules else F.lit(0)


def judge_quality(docs: DataFrame, labels: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and the deciding ``rule`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 bad, 1 good; others are
    ignored). A text fails the base test with under 10 words, or if over a
    fifth of its words lie in repeated windows of five; it is not kept. Texts
    that pass are judged by the learned list. The result holds the ``keys`` of
    each row, ``doc_id`` among them.
    """
    stats = cut_lineage(text_statistics(docs, keys))
    labelled = stats.join(labels.filter("quality in (0, 1)").select("doc_id", (1 - F.col("quality")).cast("long").alias("bad")), "doc_id")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rule = decision_list(learn_rules(labelled.filter(~failed)))
    return stats.select(*keys, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (rule == 0)).alias("kept"), rule.alias("rule"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents by a decision list learned from all labels."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
