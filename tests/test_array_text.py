from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from commentflow.functions import array_text as at


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_codecs_convert_valid_text_and_null_otherwise(spark):
    values = ["{101,7,102}", "{}", "{ 1 ,2}", "{-7}", "{7,8", " {1}", "{1}\n", "{a}", None]
    assert _eval(spark, values, at.pg_text_to_json_text) == [
        "[101, 7, 102]", "[]", None, "[-7]", None, None, None, None, None]
    values = ["[101, 7, 102]", "[]", "[1,2]", '["7"]', "[1.5]", None]
    assert _eval(spark, values, at.json_text_to_pg_text) == ["{101,7,102}", "{}", "{1,2}", None, None, None]


def test_parse_accepts_only_int32_lists(spark):
    values = ["[101, 7, 102]", "[]", "[-7]", "[2147483647, -2147483648]", "[2147483648]",
              '["7"]', "[1.5]", "[[1]]", "[null]", "[7] x", " [7]", "[7]\n", "[7,]", None]
    assert _eval(spark, values, at.parse_int_array) == [
        [101, 7, 102], [], [-7], [2147483647, -2147483648], None,
        None, None, None, None, None, None, None, None, None]


def test_json_kind_needs_exactly_one_value(spark):
    values = ["[1, 2]", " [] \n", '{"a": 1}', '"s"', "1.5", "true", "null", "[1] x", "[1,", "", None]
    kinds = _eval(spark, values, at.json_kind)
    assert kinds == ["array", "array", "object", "string", "number", "boolean", "null",
                     None, None, None, None]
    assert _eval(spark, values, at.json_length)[:2] == [2, 0]


def test_braces_swap_only_when_wrapped(spark):
    assert _eval(spark, ["{1,2}", "{1", "x{1}"], at.braces_to_brackets_if_wrapped) == ["[1,2]", "{1", "x{1}"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(-2**31, 2**31 - 1), max_size=8), min_size=1, max_size=6))
def test_encode_then_parse_is_identity(spark, arrays):
    df = spark.createDataFrame([(a,) for a in arrays], "a array<int>")
    out = df.select(
        at.parse_int_array(at.array_to_json_text(F.col("a"))).alias("j"),
        at.parse_int_array(at.braces_to_brackets(at.array_to_pg_text(F.col("a")))).alias("p"),
        at.pg_text_to_json_text(at.array_to_pg_text(F.col("a"))).alias("pj"),
        at.array_to_json_text(F.col("a")).alias("js"),
    ).collect()
    for a, r in zip(arrays, out):
        assert r["j"] == a and r["p"] == a
        assert r["pj"] == r["js"]
