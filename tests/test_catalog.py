"""Lake and staging tables by name in SQL, against plain counting."""

from collections import Counter

from commentflow.plans import catalog, lake_jobs
from commentflow.session import read_table


def test_other_sessions_query_the_tables_by_name(spark, sf001):
    names = catalog.register(spark, sf001)
    other = spark.newSession()
    lake = lake_jobs.snapshot_scan(spark, sf001).collect()
    staging = read_table(spark, sf001, "staging_rows").collect()
    assert {"lake_tables", "staging_tables", "staging_streaming"} <= set(names)
    for prefix, rows in (("lake_", lake), ("staging_", staging)):
        for table, count in Counter(r["table_name"] for r in rows).items():
            assert other.table(prefix + table).count() == count
    table = lake[0]["table_name"]
    found = other.sql(f"SELECT comment_text, labels FROM lake_{table}").collect()
    assert Counter(map(tuple, found)) == Counter((r["comment_text"], r["labels"]) for r in lake if r["table_name"] == table)


def test_a_question_across_sources(spark, sf001):
    lake = lake_jobs.snapshot_scan(spark, sf001).collect()
    staging = read_table(spark, sf001, "staging_rows").collect()
    count = lambda rows, toxic: Counter(r["table_name"] for r in rows if not toxic or r["labels"] == 1)
    parts = [count(rows, toxic) for toxic in (False, True) for rows in (lake, staging)]
    want = {(name, *[part[name] for part in parts]) for name in {*parts[0], *parts[1]}}
    assert set(map(tuple, catalog.catalog_sql(spark, sf001).collect())) == want
