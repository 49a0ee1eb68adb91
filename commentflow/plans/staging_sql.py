"""What the staging queries return, stated in SQL (DuckDB dialect) over the
``staging_rows`` table; tests compare the Spark jobs with these.

The check patterns are written for RE2 with Python's meaning: ``\\d`` is any
Unicode digit, ``\\s`` is Python's white space set, and ``$`` also allows
one final line feed.
"""

# Python's white space characters (str.isspace) as an RE2 class body.
_PY_SPACE = (r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
_S = "[" + _PY_SPACE + "]"
_D = r"\p{Nd}"

UUID_RE2 = r"^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\n?$"
JSON_IDS_RE2 = rf"^{_S}*\[{_S}*{_D}+(?:{_S}*,{_S}*{_D}+)*{_S}*\]{_S}*$"
JSON_MASK_RE2 = rf"^{_S}*\[{_S}*[01](?:{_S}*,{_S}*[01])*{_S}*\]{_S}*$"
DB_IDS_RE2 = rf"^{_S}*\{{{_S}*{_D}+(?:{_S}*,{_S}*{_D}+)*{_S}*\}}{_S}*$"
DB_MASK_RE2 = rf"^{_S}*\{{{_S}*[01](?:{_S}*,{_S}*[01])*{_S}*\}}{_S}*$"

_JSON_LIST = r"\[(-?[0-9]+( *, *-?[0-9]+)*)?\]"
_PG_LIST = r"\{(-?[0-9]+( *, *-?[0-9]+)*)?\}"


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _check(check: str, col: str, unexpected: str | None, batch: str = "table_name",
           pattern: str | None = None) -> str:
    if check == "not_null":
        return f"""
  SELECT {batch}, {"" if pattern is None else _sql_str(pattern) + " AS pattern, "}'not_null' AS "check", '{col}' AS column_name,
         count(*) AS element_count, count(*) FILTER (WHERE {col} IS NULL) AS missing_count,
         count(*) FILTER (WHERE {col} IS NULL) AS unexpected_count,
         100.0 * count(*) FILTER (WHERE {col} IS NULL) / count(*) AS unexpected_percent,
         count(*) FILTER (WHERE {col} IS NULL) = 0 AS success
  FROM staging_rows GROUP BY {batch}"""
    return f"""
  SELECT {batch}, {"" if pattern is None else _sql_str(pattern) + " AS pattern, "}'{check}' AS "check", '{col}' AS column_name,
         count(*) AS element_count, count(*) FILTER (WHERE {col} IS NULL) AS missing_count,
         count(*) FILTER (WHERE {col} IS NOT NULL AND {unexpected}) AS unexpected_count,
         CASE WHEN count({col}) > 0
              THEN 100.0 * count(*) FILTER (WHERE {col} IS NOT NULL AND {unexpected}) / count({col}) END
           AS unexpected_percent,
         count({col}) = 0 OR count(*) FILTER (WHERE {col} IS NOT NULL AND {unexpected}) = 0 AS success
  FROM staging_rows GROUP BY {batch}"""


def _regex(col: str, re2: str) -> str:
    return f"NOT regexp_matches({col}, {_sql_str(re2)})"


_IN_SET = "labels NOT IN (0, 1)"

NOT_NULL_CHECKS_SQL = " UNION ALL ".join(_check("not_null", c, None) for c in
                                          ("labels", "input_ids", "attention_mask"))
IN_SET_CHECK_SQL = _check("in_set", "labels", _IN_SET)

# unique: every non-null row whose value occurs twice or more in its table.
UNIQUE_CHECK_SQL = """
  SELECT table_name, 'unique' AS "check", 'id' AS column_name,
         count(*) AS element_count, count(*) FILTER (WHERE id IS NULL) AS missing_count,
         count(*) FILTER (WHERE id IS NOT NULL AND dup) AS unexpected_count,
         CASE WHEN count(id) > 0 THEN 100.0 * count(*) FILTER (WHERE id IS NOT NULL AND dup) / count(id) END
           AS unexpected_percent,
         count(id) = 0 OR count(*) FILTER (WHERE id IS NOT NULL AND dup) = 0 AS success
  FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) >= 2 AS dup FROM staging_rows)
  GROUP BY table_name"""

REGEX_CHECKS_SQL = " UNION ALL ".join([
    _check("match_regex", "id", _regex("id", UUID_RE2), pattern="uuid"),
    _check("match_regex", "input_ids", _regex("input_ids", JSON_IDS_RE2), pattern="json"),
    _check("match_regex", "attention_mask", _regex("attention_mask", JSON_MASK_RE2), pattern="json"),
    _check("match_regex", "input_ids", _regex("input_ids", DB_IDS_RE2), pattern="database"),
    _check("match_regex", "attention_mask", _regex("attention_mask", DB_MASK_RE2), pattern="database"),
])

# Nine checks for 'streaming', six for the other staging tables.
STAGING_SUITE_SQL = f"""
SELECT * FROM ({NOT_NULL_CHECKS_SQL} UNION ALL {IN_SET_CHECK_SQL})
UNION ALL
SELECT * FROM ({_check("not_null", "id", None)} UNION ALL {UNIQUE_CHECK_SQL}
   UNION ALL {_check("match_regex", "id", _regex("id", UUID_RE2))}
   UNION ALL {_check("match_regex", "input_ids", _regex("input_ids", JSON_IDS_RE2))}
   UNION ALL {_check("match_regex", "attention_mask", _regex("attention_mask", JSON_MASK_RE2))})
WHERE table_name = 'streaming'
UNION ALL
SELECT * FROM ({_check("match_regex", "input_ids", _regex("input_ids", DB_IDS_RE2))}
   UNION ALL {_check("match_regex", "attention_mask", _regex("attention_mask", DB_MASK_RE2))})
WHERE table_name <> 'streaming'
"""


def _pg_to_json(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_sql_str(_PG_LIST)}) THEN "
            f"'[' || regexp_replace(substr({col}, 2, length({col}) - 2), ' *, *', ', ', 'g') || ']' END")


def _json_to_pg(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_sql_str(_JSON_LIST)}) THEN "
            f"'{{' || regexp_replace(substr({col}, 2, length({col}) - 2), ' *, *', ',', 'g') || '}}' END")


ARRAYS_AS_JSON_TEXT_SQL = f"""
SELECT table_name, labels, {_pg_to_json("input_ids")} AS input_ids,
       {_pg_to_json("attention_mask")} AS attention_mask
FROM staging_rows WHERE table_name <> 'streaming'
"""

ARRAYS_AS_PG_TEXT_SQL = f"""
SELECT id, labels, {_json_to_pg("input_ids")} AS input_ids,
       {_json_to_pg("attention_mask")} AS attention_mask
FROM staging_rows WHERE table_name = 'streaming'
"""


def _parse(col: str) -> str:
    t = f"translate({col}, '{{}}', '[]')"
    cast = f"TRY_CAST({t} AS INTEGER[])"
    return (f"CASE WHEN regexp_full_match({t}, {_sql_str(_JSON_LIST)}) "
            f"AND len(list_filter({cast}, lambda x: x IS NULL)) = 0 THEN {cast} END")


PARSED_IDS_SQL = f"""
SELECT table_name, input_ids, {_parse("input_ids")} AS parsed,
       coalesce({_parse("input_ids")} IS NOT NULL, false) AS ok
FROM staging_rows
"""

# The cleaning model, with the build time pinned as in the queries.
CLEAN_TABLE_SQL = f"""
SELECT labels, input_ids, attention_mask, dbt_loaded_at FROM (
  SELECT labels, {_parse("input_ids")} AS input_ids, {_parse("attention_mask")} AS attention_mask,
         TIMESTAMPTZ '2026-11-03 12:00:00+00' AS dbt_loaded_at,
         translate(input_ids, '{{}}', '[]') AS i, translate(attention_mask, '{{}}', '[]') AS m
  FROM staging_rows
)
WHERE starts_with(i, '[') AND ends_with(i, ']') AND starts_with(m, '[') AND ends_with(m, ']')
  AND input_ids IS NOT NULL AND attention_mask IS NOT NULL
"""

# Rows and columns per staging table.
ROW_COUNTS_SQL = """
SELECT table_name, count(*) AS n_rows,
       CAST(CASE WHEN table_name = 'streaming' THEN 4 ELSE 3 END AS INTEGER) AS n_columns
FROM staging_rows GROUP BY table_name
"""

# The first five rows per table in the fixed order.
PREVIEW_SQL = """
SELECT table_name, CAST(rank AS INTEGER) AS rank, id, labels, input_ids, attention_mask FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name
      ORDER BY id ASC NULLS LAST, input_ids ASC NULLS LAST, attention_mask ASC NULLS LAST,
               labels ASC NULLS LAST) AS rank
  FROM staging_rows
) WHERE rank <= 5
"""

WAREHOUSE_SCAN_SQL = """
SELECT labels, input_ids, attention_mask FROM staging_rows WHERE table_name = 'streaming'
"""

STAGING_APPEND_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS rows_before, count(*) AS rows_after, count(*) AS inserted
FROM staging_rows WHERE table_name <> 'streaming' GROUP BY table_name
"""
