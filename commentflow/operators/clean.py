"""Clean staging rows into typed production rows.

Both staging encodings are accepted: braces become brackets, rows whose two
array texts are bracket-wrapped are kept (nulls and text with outer white
space drop silently), and kept texts are parsed into ``array<int>``.  Kept
rows that do not parse are quarantined instead of failing the build or
being silently nulled.  Labels are not filtered, rows are not deduplicated
and array lengths are not compared.  The whole model is one narrow
select/filter chain: no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.functions.array_text import braces_to_brackets, element_count, parse_int_array
from commentflow.operators.partitioning import spread

# The production table's declared contract.
PRODUCTION_SCHEMA = T.StructType([
    T.StructField("labels", T.LongType()),
    T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
    T.StructField("dbt_loaded_at", T.TimestampType()),
])


def _wrapped(c: Column) -> Column:
    return c.startswith("[") & c.endswith("]")


def _time_literal(loaded_at) -> Column:
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp")
    if isinstance(loaded_at, _dt.datetime):
        if loaded_at.tzinfo is None:
            loaded_at = loaded_at.replace(tzinfo=_dt.timezone.utc)
        micros = int(loaded_at.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    raise TypeError("loaded_at must be a datetime or a Column")


@dataclass
class CleanResult:
    rows: DataFrame        # production rows
    quarantine: DataFrame  # kept rows whose arrays do not parse


def clean_table(staging: DataFrame, loaded_at, keep_cols: tuple = ()) -> CleanResult:
    """The cleaning model over any staging DataFrame.

    ``loaded_at`` is one build time (a datetime or a literal Column) shared by
    all rows.  ``keep_cols`` are extra columns carried in front (such as a
    source table name).
    """
    ids = braces_to_brackets(F.col("input_ids"))
    mask = braces_to_brackets(F.col("attention_mask"))
    kept = spread(staging).select(
        *keep_cols, "labels", ids.alias("_ids"), mask.alias("_mask")
    ).where(_wrapped(F.col("_ids")) & _wrapped(F.col("_mask"))
            & (element_count(F.col("_ids")) >= 1) & (element_count(F.col("_mask")) >= 1))
    parsed = kept.select(
        *keep_cols, "labels", "_ids", "_mask",
        parse_int_array(F.col("_ids")).alias("input_ids"),
        parse_int_array(F.col("_mask")).alias("attention_mask"),
    )
    ok = F.col("input_ids").isNotNull() & F.col("attention_mask").isNotNull()
    rows = parsed.where(ok).select(
        *keep_cols, F.col("labels").cast("bigint"), "input_ids", "attention_mask",
        _time_literal(loaded_at).alias("dbt_loaded_at"),
    )
    quarantine = parsed.where(~ok).select(
        *keep_cols, "labels", F.col("_ids").alias("input_ids"), F.col("_mask").alias("attention_mask")
    )
    return CleanResult(rows, quarantine)


def parse_arrays(staging: DataFrame, col: str = "input_ids") -> DataFrame:
    """Parse one array column of either encoding: ``parsed`` and ``ok``."""
    parsed = parse_int_array(braces_to_brackets(F.col(col)))
    return staging.select(
        "table_name", col, parsed.alias("parsed"),
        F.coalesce(parsed.isNotNull(), F.lit(False)).alias("ok"),
    )


def contract_report(schema: T.StructType, declared: T.StructType = PRODUCTION_SCHEMA) -> list[tuple]:
    """Compare column names and types: one tuple per name in either schema."""
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    expected = {f.name: f.dataType.simpleString() for f in declared.fields}
    names = list(expected) + [n for n in actual if n not in expected]
    return [
        (n, expected.get(n), actual.get(n),
         n in expected and n in actual and expected[n] == actual[n])
        for n in names
    ]


CONTRACT_REPORT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


class ContractError(ValueError):
    """A build's columns differ from the declared contract."""


def enforce_contract(df: DataFrame, declared: T.StructType = PRODUCTION_SCHEMA) -> DataFrame:
    """Return ``df`` unchanged, or raise before anything is written."""
    bad = [r for r in contract_report(df.schema, declared) if not r[3]]
    if bad:
        raise ContractError(f"columns differ from the contract: {bad}")
    return df
