"""Label sets of metric series, stored as text.

A series' labels are text such as ``{cpu="3",instance="h:9100",mode="idle"}``
with keys in ascending order, so equal sets have equal text and the text
itself can be the join and grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_value(labels: Column, key: str) -> Column:
    """The value of ``key`` as written (escapes kept); '' when absent."""
    pattern = r'[{,]' + key + r'="((?:[^"\\]|\\.)*)"'
    return F.coalesce(F.regexp_extract(labels, pattern, 1), F.lit(""))


def label_set(key: str, value: Column) -> Column:
    """A one-label set ``{key="value"}``."""
    return F.concat(F.lit("{" + key + '="'), value, F.lit('"}'))


def label_matches(labels: Column, key: str, regex: str) -> Column:
    """True when the label's value fully matches ``regex`` (a missing label
    is the empty value), as label selectors anchor their patterns."""
    return label_value(labels, key).rlike(r"\A(?:" + regex + r")\z")
