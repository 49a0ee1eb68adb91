"""The warehouse layers: source, staging and production schemas.

``create_layers`` creates the three schemas and their tables when absent,
each table as Parquet at a location under ``warehouse_root``: the source
table of raw comments, the stream staging table (with its id), the batch
staging tables, and the production table partitioned by label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("m2", "staging", "production")
TABLES = {
    "m2.streaming": "comment_text STRING, labels BIGINT",
    "staging.streaming": "id STRING, labels BIGINT, input_ids STRING, attention_mask STRING",
    "staging.text_comment": "labels BIGINT, input_ids STRING, attention_mask STRING",
    "production.table_clean": ("labels BIGINT, input_ids ARRAY<INT>, attention_mask ARRAY<INT>, "
                               "dbt_loaded_at TIMESTAMP"),
}
PARTITIONS = {"production.table_clean": "labels"}


def create_layers(spark: SparkSession, warehouse_root: str, batch_tables: tuple = ()) -> DataFrame:
    """Create the schemas and tables if absent; return the catalog listing.

    ``batch_tables`` names extra batch staging tables (one per lake table)
    with the batch staging columns."""
    for db in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{warehouse_root}/{db}.db'")
    tables = dict(TABLES)
    for t in batch_tables:
        tables[f"staging.{t}"] = TABLES["staging.text_comment"]
    for name, cols in tables.items():
        db, table = name.split(".")
        part = f" PARTITIONED BY ({PARTITIONS[name]})" if name in PARTITIONS else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} "
                  f"LOCATION '{warehouse_root}/{db}.db/{table}'")
    rows = []
    for db in LAYERS:
        rows += [(db, t.name) for t in spark.catalog.listTables(db)]
    return spark.createDataFrame(rows, "layer string, table_name string")
