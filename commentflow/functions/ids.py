"""Stable surrogate ids.

Streamed rows need an id that is unique per change record and the same on
every rerun or replay, so it is a name-based (version 5) UUID of the
record's position ``topic/partition/offset`` -- never of the text, because
equal comments are separate rows.  Computed with Spark's ``sha1``; equal to
Python's ``uuid.uuid5(RECORD_NAMESPACE, name)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:commentflow:change-record")


def record_name(topic: Column, partition: Column, offset: Column) -> Column:
    return F.concat_ws("/", topic, partition.cast("string"), offset.cast("string"))


def uuid5(name: Column, namespace: uuid.UUID = RECORD_NAMESPACE) -> Column:
    """RFC 4122 version-5 UUID text of ``name`` (UTF-8) in ``namespace``."""
    h = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    # The variant digit keeps the hash's low two bits under the bits 10.
    digit = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), digit % 4 + 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """The surrogate id of the change record at ``topic/partition/offset``."""
    return uuid5(record_name(topic, partition, offset))
