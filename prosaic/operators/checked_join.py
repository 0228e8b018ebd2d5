"""A join that finds exactly one partner for every row, or stops the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from prosaic.session import cut_lineage


def checked_join(left: DataFrame, right: DataFrame, on: str, what: str) -> DataFrame:
    """``left`` with the columns of its one partner in ``right``; a ``ValueError`` tells of missing and repeated keys.

    Both are counted while the joined rows are stored, so the tables are read
    once. ``what`` names the right side in the message. A null key has no
    partner. Repeated keys of ``right`` matter only if ``left`` asks for them.
    """
    others = [c for c in right.columns if c != on]
    partners = right.groupBy(on).agg(F.count("*").alias("_partners"), F.first(F.struct(*others)).alias("_partner"))
    missing, repeated = F.col("_partners").isNull(), F.col("_partners") > 1
    seen = Observation()
    joined = cut_lineage(left.join(partners, on, "left").observe(
        seen, F.count("*").alias("rows"), F.count_if(missing).alias("missing"), F.count_if(repeated).alias("repeated"),
        F.min(F.when(missing | repeated, F.col(on).cast("string"))).alias("example")))
    counts = seen.get
    if counts["missing"] or counts["repeated"]:
        raise ValueError(f"of {counts['rows']} rows, {counts['missing']} have no {what} and {counts['repeated']} have several "
                         f"(by {on}, for example {counts['example']!r})")
    return joined.select(*left.columns, "_partner.*")
