"""Data-quality checks over batches of rows.

A suite is a list of ``Rule`` objects.  ``run_suite`` evaluates every
row-level rule of every batch in one aggregation over one scan (Catalyst does
not merge separate actions), adds uniqueness from a second, partially
aggregated count per value, and returns one result row per batch and rule:

``check, column_name, element_count, missing_count, unexpected_count,
unexpected_percent, success``

Semantics: ``not_null`` counts nulls over all rows; ``in_set``, ``unique``
and ``match_regex`` ignore nulls and report percentages over non-null rows
(null when there are none).  A rule passes when the passing share is at least
``mostly`` or there is nothing to check.  ``unique`` counts every non-null
row whose exact value occurs twice or more in the batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.functions import patterns
from commentflow.functions.array_text import (
    braces_to_brackets_if_wrapped, is_nonempty_json_array, json_kind, json_length,
)
from commentflow.operators.partitioning import spread

RESULT_COLUMNS = [
    "check", "column_name", "element_count", "missing_count",
    "unexpected_count", "unexpected_percent", "success",
]

CHECK_NAMES = {"not_null", "in_set", "unique", "match_regex"}


@dataclass(frozen=True)
class Rule:
    check: str
    column: str
    values: tuple = ()
    pattern: Optional[str] = None
    pattern_name: Optional[str] = None
    mostly: float = 1.0
    # Batches the rule applies to: None means all; otherwise a predicate
    # name understood by ``_applies`` ('with_id' or 'without_id').
    scope: Optional[str] = None

    def __post_init__(self):
        if self.check not in CHECK_NAMES:
            raise ValueError(f"unknown check {self.check!r}")
        if self.check == "match_regex" and not self.pattern:
            raise ValueError("match_regex needs a pattern")

    def to_json(self) -> dict:
        d = {"check": self.check, "column": self.column, "mostly": self.mostly}
        if self.values:
            d["values"] = list(self.values)
        if self.pattern:
            d["pattern"] = self.pattern
            d["pattern_name"] = self.pattern_name
        if self.scope:
            d["scope"] = self.scope
        return d

    @staticmethod
    def from_json(d: dict) -> "Rule":
        return Rule(
            check=d["check"], column=d["column"], values=tuple(d.get("values", ())),
            pattern=d.get("pattern"), pattern_name=d.get("pattern_name"),
            mostly=float(d.get("mostly", 1.0)), scope=d.get("scope"),
        )


def suite_to_json(rules: Sequence[Rule]) -> str:
    return json.dumps([r.to_json() for r in rules], indent=1)


def suite_from_json(text: str) -> list[Rule]:
    rules = [Rule.from_json(d) for d in json.loads(text)]
    if not rules:
        raise ValueError("the suite is empty: it would check nothing")
    return rules


# The staging suites.  Every staging table gets null checks on the label and
# both arrays and the label set {0, 1}; stream staging (which has an id) adds
# null, uniqueness and UUID checks on id and the JSON array patterns, batch
# staging the database array patterns.
BASE_STAGING_RULES = [
    Rule("not_null", "labels"),
    Rule("not_null", "input_ids"),
    Rule("not_null", "attention_mask"),
    Rule("in_set", "labels", values=(0, 1)),
]
STREAM_STAGING_RULES = BASE_STAGING_RULES + [
    Rule("not_null", "id"),
    Rule("unique", "id"),
    Rule("match_regex", "id", pattern=patterns.UUID_PATTERN, pattern_name="uuid"),
    Rule("match_regex", "input_ids", pattern=patterns.JSON_IDS_PATTERN, pattern_name="json"),
    Rule("match_regex", "attention_mask", pattern=patterns.JSON_MASK_PATTERN, pattern_name="json"),
]
BATCH_STAGING_RULES = BASE_STAGING_RULES + [
    Rule("match_regex", "input_ids", pattern=patterns.DB_IDS_PATTERN, pattern_name="database"),
    Rule("match_regex", "attention_mask", pattern=patterns.DB_MASK_PATTERN, pattern_name="database"),
]
REGEX_RULES = [
    Rule("match_regex", "id", pattern=patterns.UUID_PATTERN, pattern_name="uuid"),
    Rule("match_regex", "input_ids", pattern=patterns.JSON_IDS_PATTERN, pattern_name="json"),
    Rule("match_regex", "attention_mask", pattern=patterns.JSON_MASK_PATTERN, pattern_name="json"),
    Rule("match_regex", "input_ids", pattern=patterns.DB_IDS_PATTERN, pattern_name="database"),
    Rule("match_regex", "attention_mask", pattern=patterns.DB_MASK_PATTERN, pattern_name="database"),
]


def staging_suite(has_id: bool) -> list[Rule]:
    """The suite for one staging table: nine checks with an id, else six."""
    return list(STREAM_STAGING_RULES if has_id else BATCH_STAGING_RULES)


def _unexpected(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.check == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.check == "match_regex":
        return c.isNotNull() & ~c.rlike(patterns.to_java_regex(rule.pattern))
    raise ValueError(rule.check)


def run_suite(
    df: DataFrame,
    rules: Sequence[Rule],
    batch_col: str,
    applies: Optional[dict] = None,
) -> DataFrame:
    """Evaluate ``rules`` on each batch (value of ``batch_col``) of ``df``.

    ``applies`` maps a rule scope name to a Column predicate over
    ``batch_col``; rules with a scope only report for matching batches.
    Returns ``batch_col, rule_no, pattern`` plus ``RESULT_COLUMNS``.
    """
    rules = list(rules)
    if not rules:
        raise ValueError("the suite is empty: it would check nothing")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(F.col(r.column).isNull()).alias(f"_null_{i}"))
        if r.check in ("in_set", "match_regex"):
            aggs.append(F.count_if(_unexpected(r)).alias(f"_bad_{i}"))
    # Pattern rules are the costly part: evaluate them on every core.
    costly = any(r.check == "match_regex" for r in rules)
    main = (spread(df) if costly else df).groupBy(batch_col).agg(*aggs)

    unique_cols = sorted({r.column for r in rules if r.check == "unique"})
    for col_name in unique_cols:
        # Partial aggregation per (batch, value) keeps hot values cheap.
        dup = (
            df.where(F.col(col_name).isNotNull())
            .groupBy(batch_col, col_name).count()
            .groupBy(batch_col)
            .agg(F.sum(F.when(F.col("count") >= 2, F.col("count")).otherwise(0)).alias(f"_dup_{col_name}"))
        )
        main = main.join(dup, batch_col, "left")

    structs = []
    for i, r in enumerate(rules):
        rows = F.col("_rows")
        nulls = F.col(f"_null_{i}")
        nonnull = rows - nulls
        if r.check == "not_null":
            bad = nulls
            denom = rows
        elif r.check == "unique":
            bad = F.coalesce(F.col(f"_dup_{r.column}"), F.lit(0))
            denom = nonnull
        else:
            bad = F.col(f"_bad_{i}")
            denom = nonnull
        pct = F.when(denom > 0, bad * 100.0 / denom)
        success = (denom == 0) | ((denom - bad) / denom >= F.lit(r.mostly))
        applies_here = F.lit(True)
        if r.scope is not None:
            applies_here = applies[r.scope]
        structs.append(
            F.when(applies_here, F.struct(
                F.lit(i).alias("rule_no"),
                F.lit(r.pattern_name).cast("string").alias("pattern"),
                F.lit(r.check).alias("check"),
                F.lit(r.column).alias("column_name"),
                rows.cast("bigint").alias("element_count"),
                nulls.cast("bigint").alias("missing_count"),
                bad.cast("bigint").alias("unexpected_count"),
                pct.cast("double").alias("unexpected_percent"),
                success.alias("success"),
            ))
        )
    return (
        main.select(batch_col, F.explode(F.array(*structs)).alias("_r"))
        .where(F.col("_r").isNotNull())
        .select(batch_col, "_r.*")
    )


def check_staging_tables(staging: DataFrame, table_col: str = "table_name",
                         stream_table: str = "streaming") -> DataFrame:
    """The staging suite per staging table: nine checks for the stream
    staging table (the one with ids), six for batch staging tables."""
    scoped = [Rule(**{**r.__dict__, "scope": "with_id"}) for r in STREAM_STAGING_RULES[4:]]
    scoped += [Rule(**{**r.__dict__, "scope": "without_id"}) for r in BATCH_STAGING_RULES[4:]]
    rules = BASE_STAGING_RULES + scoped
    is_stream = F.col(table_col) == stream_table
    res = run_suite(staging, rules, table_col,
                    applies={"with_id": is_stream, "without_id": ~is_stream})
    return res.select(table_col, *RESULT_COLUMNS)


def json_array_failure(ids_col: str = "input_ids", mask_col: str = "attention_mask") -> Column:
    """True for a row whose id or mask text is not a non-empty JSON array
    (brace-wrapped text read as brackets; nulls and malformed text fail)."""
    def bad(c: Column) -> Column:
        return ~is_nonempty_json_array(braces_to_brackets_if_wrapped(c))

    return bad(F.col(ids_col)) | bad(F.col(mask_col))


def failing_json_arrays(staging: DataFrame, ids_col: str = "input_ids",
                        mask_col: str = "attention_mask") -> DataFrame:
    """Rows whose id or mask text is not a non-empty JSON array.

    Brace-wrapped text is read as its bracket form first; nulls and malformed
    text fail.  Zero rows is a pass.
    """
    return spread(staging).where(json_array_failure(ids_col, mask_col))


def json_kinds(staging: DataFrame, ids_col: str = "input_ids",
               mask_col: str = "attention_mask") -> DataFrame:
    """JSON kind and array length of both array texts, as the array test sees them."""
    ids = braces_to_brackets_if_wrapped(F.col(ids_col))
    mask = braces_to_brackets_if_wrapped(F.col(mask_col))
    return spread(staging).select(
        "table_name",
        json_kind(ids).alias("ids_kind"), json_length(ids).alias("ids_length"),
        json_kind(mask).alias("mask_kind"), json_length(mask).alias("mask_length"),
    )
