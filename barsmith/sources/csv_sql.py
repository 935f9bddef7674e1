"""Reference SQL (DuckDB) for the raw-CSV queries over ``bar_file_lines``.

Fields are cut at separators preceded by an even number of double quotes
(after closing a quote left open at the line end), then unquoted. Typed
values accept only plain integers, plain decimals and YYYY-MM-DD dates.
"""

from __future__ import annotations

from barsmith.functions.csvtext import NULL_TOKENS
from barsmith.roles import SOURCE_FILE_COLUMNS, SourceRoles

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_INTS = ("SecurityID", "TradedVolume", "NumberOfTrades")
_DOUBLES = ("StartPrice", "MaxPrice", "MinPrice", "EndPrice")


def _split(line: str, sep: str) -> str:
    """SQL list of the fields of ``line`` split at ``sep`` outside quotes."""
    closed = (
        f"(CASE WHEN (length({line}) - length(replace({line}, '\"', ''))) % 2 = 1 "
        f"THEN {line} || '\"' ELSE {line} END)"
    )
    cuts = (
        f"list_filter(range(1, length({closed}) + 1), lambda i: substr({closed}, i, 1) = {sep} "
        f"AND (length(substr({closed}, 1, i - 1)) - length(replace(substr({closed}, 1, i - 1), '\"', ''))) % 2 = 0)"
    )
    bounds = f"list_concat([0], {cuts}, [length({closed}) + 1])"
    raw = (
        f"list_transform(range(1, len({bounds})), lambda k: substr({closed}, {bounds}[k] + 1, "
        f"{bounds}[k + 1] - {bounds}[k] - 1))"
    )
    unquoted = (
        f"list_transform({raw}, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        f"THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )
    return f"(CASE WHEN contains({line}, '\"') THEN {unquoted} ELSE string_split({line}, {sep}) END)"


def _value(name: str) -> str:
    pos = f"list_position(header, '{name}')"
    v = f"fields[{pos}]"
    return f"(CASE WHEN {pos} IS NOT NULL AND {pos} > 0 AND {v} NOT IN ({_TOKENS}) THEN {v} END)"


def _typed(name: str) -> str:
    v = _value(name)
    if name in _INTS:
        return f"(CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END)"
    if name in _DOUBLES:
        return f"TRY_CAST({v} AS DOUBLE)"
    if name == "Date":
        return f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END)"
    return v


def _bad() -> str:
    names = [*_INTS, *_DOUBLES, "Date"]
    return " OR ".join(f"({_value(n)} IS NOT NULL AND {_typed(n)} IS NULL)" for n in names)


_SPLIT_CTES = f"""headers AS (
    SELECT source_key, CASE WHEN contains(line, ';') THEN ';' ELSE ',' END AS sep, line AS header_line
    FROM bar_file_lines WHERE line_no = 0
),
files AS (SELECT source_key, sep, {_split("header_line", "sep")} AS header FROM headers),
data AS (
    SELECT l.source_key, l.line_no, l.line, f.sep, f.header, {_split("l.line", "f.sep")} AS fields
    FROM bar_file_lines l JOIN files f USING (source_key)
    WHERE l.line_no > 0 AND l.line <> ''
),
valued AS (
    SELECT DISTINCT source_key FROM data
    WHERE len(list_filter(fields, lambda x: x NOT IN ({_TOKENS}))) > 0
),
lines AS (
    SELECT d.*, len(fields) = len(header) AS count_ok, v.source_key IS NOT NULL AS has_value
    FROM data d LEFT JOIN valued v USING (source_key)
)"""

CSV_SCAN_SQL = f"""WITH {_SPLIT_CTES}
SELECT source_key, line_no, {", ".join(f"{_typed(n)} AS {n}" for n in SOURCE_FILE_COLUMNS)}
FROM lines WHERE count_ok AND has_value AND NOT ({_bad()})"""

CSV_MALFORMED_LINES_SQL = f"""WITH {_SPLIT_CTES}
SELECT source_key, line_no, line,
       CASE WHEN NOT count_ok THEN 'field_count' WHEN {_bad()} THEN 'bad_value' END AS reason
FROM lines WHERE NOT count_ok OR ({_bad()})"""

UNION_FILES_BY_NAME_SQL = f"""WITH {_SPLIT_CTES}
SELECT source_key, line_no, {", ".join(f"{_value(n)} AS {n}" for n in [*SOURCE_FILE_COLUMNS, "Venue"])}
FROM lines WHERE count_ok AND has_value"""

_REPORT = sorted(SourceRoles().columns)

CSV_HEADER_PROFILE_SQL = f"""WITH {_SPLIT_CTES},
counts AS (SELECT source_key, count(*) AS n FROM data GROUP BY source_key)
SELECT f.source_key, f.sep AS separator, CAST(len(f.header) AS INTEGER) AS n_columns,
       list_sort(list_filter([{", ".join(f"'{c}'" for c in _REPORT)}], lambda c: NOT list_contains(f.header, c))) AS missing_columns,
       list_sort(list_filter(f.header, lambda c: c NOT IN ({", ".join(f"'{c}'" for c in SOURCE_FILE_COLUMNS)}))) AS extra_columns,
       coalesce(c.n, 0) AS data_lines
FROM files f LEFT JOIN counts c USING (source_key)"""

CSV_SKIP_EMPTY_FILES_SQL = f"""WITH {_SPLIT_CTES},
counts AS (SELECT source_key, count(*) AS n FROM data GROUP BY source_key)
SELECT f.source_key, CASE WHEN coalesce(c.n, 0) = 0 THEN 'header_only' ELSE 'all_null' END AS reason
FROM files f LEFT JOIN counts c USING (source_key) LEFT JOIN valued v USING (source_key)
WHERE coalesce(c.n, 0) = 0 OR v.source_key IS NULL"""

FILE_LOAD_RECONCILIATION_SQL = """WITH loaded AS (
    SELECT source_key, count(*) AS n FROM (SELECT DISTINCT source_key, line_no FROM price_bars) GROUP BY 1
    UNION ALL SELECT source_key, count(*) FILTER (line_no > 0) FROM bar_file_lines GROUP BY 1),
keys AS (SELECT source_key FROM source_files UNION SELECT source_key FROM loaded)
SELECT k.source_key, f.size_bytes, CAST(coalesce(l.n, 0) AS BIGINT) AS loaded_rows,
       CASE WHEN f.source_key IS NULL THEN 'not_listed' WHEN l.n > 0 THEN 'loaded' ELSE 'no_rows' END AS status
FROM keys k LEFT JOIN source_files f USING (source_key)
LEFT JOIN (SELECT source_key, sum(n) AS n FROM loaded GROUP BY 1) l USING (source_key)"""
