"""How far the wording of a group of texts has moved from a reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def token_counts(rows: DataFrame, group: list, ignored: tuple = (101, 102)) -> DataFrame:
    """How often each id of ``input_ids`` occurs per ``group``: ``token, n``.
    The marks at both ends of a text are ``ignored``."""
    tokens = rows.select(*group, F.explode("input_ids").alias("token")).where(~F.col("token").isin(*ignored))
    return tokens.groupBy(*group, "token").agg(F.count(F.lit(1)).alias("n"))


def divergence(counts: DataFrame, reference: DataFrame, group: list) -> DataFrame:
    """Jensen-Shannon divergence in bits, 0 to 1, of each group's tokens from the
    reference's: ``tokens, divergence`` per ``group``.

    Only tokens of the group are joined: those that the reference alone has add
    half of their share there, which is half of what the others leave.
    """
    total = reference.agg(F.sum("n").alias("_all"))
    known = reference.select("token", F.col("n").alias("_known"))
    sizes = counts.groupBy(*group).agg(F.sum("n").alias("tokens"))
    # The reference total is one row.
    shares = counts.join(sizes, group).join(known, "token", "left").join(F.broadcast(total), F.lit(True))
    p, q = F.col("n") / F.col("tokens"), F.coalesce(F.col("_known") / F.col("_all"), F.lit(0.0))
    middle = (p + q) / 2
    term = (p * F.log2(p / middle) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)) / 2
    found = shares.groupBy(*group).agg(F.first("tokens").alias("tokens"), F.sum(term).alias("_both"), F.sum(q).alias("_met"), F.first("_all").alias("_all"))
    value = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_both") + (1 - F.col("_met")) / 2))
    return found.select(*group, "tokens", F.when(F.col("_all") > 0, value).alias("divergence"))
