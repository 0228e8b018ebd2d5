"""DataFrame operators: each takes DataFrames keyed by a document id and
returns a DataFrame, so they chain with ``DataFrame.transform``."""
