"""One SQL catalog over lake and warehouse tables.

``register`` stores every lake table at its latest snapshot as ``lake_<table>``
and every staging table as ``staging_<table>``, plus the unions ``lake_tables``
and ``staging_tables`` (with a ``table_name`` column).  They are catalog views
over the stored files, so other sessions -- and with a shared metastore, other
applications -- query them by name in plain SQL, and Catalyst prunes their
columns and filters as for any table.  ``lake_files`` lists the data files that
are live in the snapshots; registering again moves on to later ones.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from commentflow.session import read_table, run_folder
from commentflow.sources import lake

# A cross-source question in plain SQL: per table name, rows in the lake
# snapshot, in batch staging, and in stream staging with a given label.
CROSS_SOURCE_SQL = """
SELECT coalesce(l.table_name, s.table_name) AS table_name,
       coalesce(l.lake_rows, 0) AS lake_rows,
       coalesce(s.staging_rows, 0) AS staging_rows,
       coalesce(l.lake_toxic, 0) AS lake_toxic,
       coalesce(s.staging_toxic, 0) AS staging_toxic
FROM (SELECT table_name, count(*) AS lake_rows, count_if(labels = 1) AS lake_toxic
      FROM lake_tables GROUP BY table_name) l
FULL OUTER JOIN
     (SELECT table_name, count(*) AS staging_rows, count_if(labels = 1) AS staging_toxic
      FROM staging_tables GROUP BY table_name) s
ON l.table_name = s.table_name
"""


def _view_names(prefix: str, tables: list) -> dict:
    """A view name per table; names that would be equal get a number."""
    names: dict = {}
    taken = {"lake_tables", "lake_files", "staging_tables"}
    for table in sorted(tables):
        plain = name = prefix + re.sub(r"[^0-9A-Za-z_]", "_", table)
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{plain}_{number}"
        taken.add(name.lower())
        names[table] = name
    return names


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(spark: SparkSession, tables_dir: str) -> list:
    """Store the views in the current database; returns their names."""
    stored = {name: f"parquet.`{tables_dir.rstrip('/')}/{name}.parquet`" for name in ("lake_rows", "staging_rows")}
    actions = lake.check_protocol(lake.parse_log(read_table(spark, tables_dir, "lake_log")))
    folder = run_folder(spark, "catalog")
    lake.live_files(actions).select("table_name", "version", "file_key", "size").write.parquet(folder)
    spark.sql("DROP TABLE IF EXISTS lake_files")
    spark.sql(f"CREATE TABLE lake_files USING parquet LOCATION {_literal(folder)}")
    views = {
        "lake_tables": "SELECT table_name, comment_text, labels FROM lake_files "
                       f"JOIN {stored['lake_rows']} ON object_key = file_key",
        "staging_tables": f"SELECT * FROM {stored['staging_rows']}",
    }
    # Table names are metadata: one per table, never per row.
    for prefix, union, names in (("lake_", "lake_tables", spark.table("lake_files")),
                                 ("staging_", "staging_tables", read_table(spark, tables_dir, "staging_rows"))):
        tables = [t for (t,) in names.select("table_name").distinct().collect() if t is not None]
        for table, view in _view_names(prefix, tables).items():
            views[view] = f"SELECT * EXCEPT (table_name) FROM {union} WHERE table_name = {_literal(table)}"
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")
    return list(views)


def catalog_sql(spark: SparkSession, tables_dir: str, sql: str = CROSS_SOURCE_SQL) -> DataFrame:
    """Register the catalog and answer ``sql`` across lake and warehouse."""
    register(spark, tables_dir)
    return spark.sql(sql)
