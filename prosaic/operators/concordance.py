"""Keywords in context: tokens keep their place, case and marks, and each hit shows its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prosaic.functions import text as tx
from prosaic.functions.patterns import matches_any


def keyword_windows(docs: DataFrame, id_col: str, text: str, patterns: list[str], width: int = 5) -> DataFrame:
    """One row for each token of ``text`` that matches a lower-case word pattern.

    Returns ``id_col``; ``position``, the token's place among all tokens, marks
    included, from 1; ``keyword`` as written; ``before`` and ``after``, up to
    ``width`` tokens on each side joined by blanks. Tokens are lower-cased for
    the comparison only. Null and empty texts have no rows. Windows are cut
    while the text is at hand, so only hits leave the row.
    """
    tokens = tx.marked_tokens(F.col(text), lower=False)
    placed = lambda t: F.filter(F.transform(t, lambda w, i: F.struct((i + 1).alias("position"), w.alias("keyword"))),
                                lambda x: matches_any(F.lower(x["keyword"]), patterns))
    window = lambda t, x: F.struct(
        x["position"].alias("position"), x["keyword"].alias("keyword"),
        F.array_join(F.slice(t, F.greatest(x["position"] - width, F.lit(1)), F.least(x["position"] - 1, F.lit(width))), " ").alias("before"),
        F.array_join(F.slice(t, x["position"] + 1, F.lit(width)), " ").alias("after"))
    hits = tx.let(tokens, lambda t: F.transform(placed(t), lambda x: window(t, x)))
    return docs.select(id_col, F.explode(hits).alias("hit")).select(id_col, "hit.*")
