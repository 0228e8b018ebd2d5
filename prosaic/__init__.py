"""prosaic: text analytics on Spark DataFrames.

Turns text columns into token, n-gram, dictionary, sentiment, embedding and
dependency-motif features, scores them with rank accuracy, and fits penalised
and tree models on them.  Every operator takes and returns DataFrames keyed by
a document id, so work is partitioned and shuffled by Spark instead of being
collected to one machine.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
