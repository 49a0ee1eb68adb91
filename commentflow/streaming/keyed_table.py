"""A stored table that follows a stream of inserts and retractions.

Rows lie in buckets by the digest of their image, because a retraction names an
image and not an id.  A micro-batch reads and rewrites only the buckets of its
own changes; the index of each version says which folder holds each bucket's
current rows.  Buckets hold about ``ROWS_PER_BUCKET`` rows: when the table has
outgrown them, one micro-batch deals all rows to more buckets, so the cost of
a change does not depend on the table's size in the long run.

Partitions of a topic are read side by side, so a change may arrive after
changes that follow it in the source.  Removed rows and their retractions are
therefore kept until the source time has moved on by ``LATENESS``, and pairing
them with late changes gives the same rows as applying everything in order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from commentflow.operators.upsert import NO_MATCH, paired
from commentflow.streaming import versioned as vs

ROWS_PER_BUCKET = 1_000_000
GROWTH = 4
LATENESS = "1 hour"
INDEX = "bucket int, buckets int, version string, rows bigint"


class KeyedTable:
    """The table below ``root``.  ``columns`` is the schema of its changes:
    ``image, change, seq, lsn, partition, offset, source_ts, id`` and what else
    the table holds."""

    def __init__(self, spark: SparkSession, root: str, columns: str):
        self.spark, self.columns = spark, StructType.fromDDL(columns)
        self.data, self.index = vs.Written(spark, f"{root}/data"), vs.Written(spark, f"{root}/index")

    def _entries(self, held: list) -> DataFrame:
        """Stored rows of the buckets in ``held``, with their ``state``."""
        folders = sorted({f"{self.data.root}/version={row['version']}" for row in held})
        schema = StructType([*self.columns.fields, StructField("state", StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        placed = StructType([*schema.fields, StructField("version", StringType()), StructField("bucket", IntegerType())])
        stored = self.spark.read.schema(placed).option("basePath", self.data.root).parquet(*folders)
        wanted = self.spark.createDataFrame([(row["version"], row["bucket"]) for row in held], "version string, bucket int")
        return stored.join(F.broadcast(wanted), ["version", "bucket"]).drop("version", "bucket")

    def apply(self, changes: DataFrame, name: str) -> None:
        """Write version ``name``: the version before it after ``changes``."""
        held = vs.read_version(self.spark, self.index.root, vs.latest_before(self.spark, self.index.root, name), INDEX).collect()
        changes = changes.select(*self.columns.names).persist()
        try:
            new = changes.agg(F.count("*").alias("rows"), F.max("source_ts").alias("newest")).first()
            if new["rows"]:
                held = self._rewritten(changes, name, held, new)
        finally:
            changes.unpersist()
        self.index.write(self.spark.createDataFrame(held, INDEX).coalesce(1), name)
        before = vs.latest_before(self.spark, self.index.root, name)
        used = held + vs.read_version(self.spark, self.index.root, before, INDEX).collect()
        self.data.remove_except({row["version"] for row in used})
        self.index.remove_except(set())

    def _rewritten(self, changes: DataFrame, name: str, held: list, new) -> list:
        buckets = held[0]["buckets"] if held else 0
        total = sum(row["rows"] for row in held) + new["rows"]
        if total > buckets * ROWS_PER_BUCKET:
            buckets = GROWTH * math.ceil(total / ROWS_PER_BUCKET)
        bucket = F.pmod(F.xxhash64("image"), F.lit(buckets)).cast("int").alias("bucket")
        if held and held[0]["buckets"] == buckets:
            touched = {row["bucket"] for row in changes.select(bucket).distinct().collect()}
        else:
            touched = {row["bucket"] for row in held}
        old = [row for row in held if row["bucket"] in touched]

        pairs = paired(self._entries(old).drop("state").unionByName(changes))
        settled = F.col("retract.source_ts") < F.lit(new["newest"]) - F.expr(f"INTERVAL {LATENESS}")
        recent = pairs.where(~(F.col("ended") & F.coalesce(settled, F.lit(True))))
        state = lambda row, alone: F.when(F.col(row).isNotNull(), F.struct(
            F.col(row).alias("row"), F.when(F.col("ended"), "removed").otherwise(alone).alias("state")))
        rows = recent.select(F.explode(F.array(state("insert", "live"), state("retract", "open"))).alias("e")).where("e IS NOT NULL")
        rows = rows.select("e.row.*", "e.state").select("*", bucket).hint("rebalance", "state", "bucket")
        self.data.write(rows, name, ("state", "bucket"))
        written = self.spark.read.schema("state string, bucket int").parquet(f"{self.data.root}/version={name}")
        counts = written.groupBy("bucket").count().collect()
        return [row for row in held if row["bucket"] not in touched] + [
            Row(bucket=row["bucket"], buckets=buckets, version=name, rows=row["count"]) for row in counts]

    def live(self) -> DataFrame:
        """The table's rows.  Fails if a retraction is still without its row."""
        held = vs.read_version(self.spark, self.index.root, vs.latest(self.spark, self.index.root), INDEX).collect()
        entries = self._entries(held).where(F.col("state").isin("live", "open"))
        found = F.when(F.col("state") == "open", F.raise_error(F.lit(NO_MATCH)).cast("boolean")).otherwise(F.lit(True))
        return entries.where(found).drop("state")
