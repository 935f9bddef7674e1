"""Reference SQL (DuckDB) for the ledger and run-window queries.

Standard window: first date 2024-03-01, as-of date 2024-05-31.
"""

from __future__ import annotations

_PARSED = """(SELECT TRY_CAST(source_date AS DATE) AS source_date,
        strptime(CASE WHEN length(datetime_of_processing) = 10 THEN datetime_of_processing || ' 00:00:00'
                      ELSE datetime_of_processing END, '%Y-%m-%d %H:%M:%S') AS datetime_of_processing
 FROM processing_ledger)"""


def _days(first: str, last: str, name: str = "day") -> str:
    return (
        f"(SELECT CAST(generate_series AS DATE) AS {name} "
        f"FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))"
    )


_MISSING = f"""(SELECT source_date FROM {_days('2024-03-01', '2024-05-31', 'source_date')}
 WHERE source_date NOT IN (SELECT source_date FROM {_PARSED} WHERE source_date IS NOT NULL))"""

_EXTRACT = f"(SELECT min(source_date) FROM {_MISSING})"

CALENDAR_SPINE_SQL = f"SELECT day FROM {_days('2024-02-29', '2024-05-31')}"

PROCESSED_DATES_SQL = f"SELECT DISTINCT source_date FROM {_PARSED} WHERE source_date IS NOT NULL"

MISSING_DATES_SQL = f"SELECT source_date FROM {_MISSING}"

EARLIEST_MISSING_DATE_SQL = f"SELECT {_EXTRACT} AS extract_date"

BACKFILL_WINDOW_SQL = f"""SELECT day, day < {_EXTRACT} AS is_lookback
FROM {_days('2024-02-29', '2024-05-31')} WHERE day >= {_EXTRACT} - 1"""

COMMIT_DATES_SQL = f"SELECT day FROM {_days('2024-03-01', '2024-05-31')} WHERE day >= {_EXTRACT}"

DATE_PARSE_FORMAT_SQL = f"""SELECT source_date, datetime_of_processing AS processed_at,
       strftime(source_date, '%Y-%m-%d') AS source_date_text,
       strftime(datetime_of_processing, '%Y-%m-%d %H:%M:%S') AS processed_text
FROM {_PARSED}"""

LEDGER_UNION_SQL = f"""SELECT * FROM {_PARSED}
UNION ALL SELECT day, TIMESTAMP '2024-04-22 06:00:00' FROM {_days('2024-04-19', '2024-04-21')}"""

LEDGER_GAP_RANGES_SQL = f"""WITH m AS (
    SELECT source_date, source_date - CAST(row_number() OVER (ORDER BY source_date) AS INTEGER) AS grp FROM {_MISSING}
)
SELECT min(source_date) AS gap_start, max(source_date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM m GROUP BY grp"""

LEDGER_RERUN_HISTORY_SQL = f"""SELECT source_date, count(*) AS commits, min(datetime_of_processing) AS first_processed,
       max(datetime_of_processing) AS last_processed
FROM {_PARSED} GROUP BY source_date HAVING count(*) > 1"""

LEDGER_COMPACTION_SQL = f"""SELECT source_date, max(datetime_of_processing) AS datetime_of_processing
FROM {_PARSED} GROUP BY source_date"""

LEDGER_APPEND_SQL = f"""SELECT * FROM {_PARSED}
UNION ALL SELECT day, TIMESTAMP '2024-06-01 06:00:00' FROM {_days('2024-05-11', '2024-05-31')}"""

IDEMPOTENT_RERUN_SQL = f"""SELECT * FROM {_PARSED}
UNION ALL SELECT day, TIMESTAMP '2024-06-01 06:00:00' FROM {_days('2024-03-01', '2024-05-31')} WHERE day >= {_EXTRACT}"""

RESUMED_LEDGER_SQL = f"""SELECT * FROM {_PARSED}
UNION ALL SELECT day, TIMESTAMP '2024-06-01 06:30:00' FROM {_days('2024-03-01', '2024-05-31')} WHERE day >= {_EXTRACT}"""

PUBLISH_AND_COMMIT_SQL = f"""SELECT day AS source_date, TIMESTAMP '2024-06-01 06:00:00' AS datetime_of_processing
FROM {_days('2024-03-04', '2024-05-31')}"""

LATE_BARS_AFTER_COMMIT_SQL = f"""WITH commits AS (
    SELECT source_date, min(datetime_of_processing) AS committed_at FROM {_PARSED} GROUP BY source_date
)
SELECT c.source_date AS Date, c.committed_at, count(DISTINCT p.source_key) AS late_files, count(*) AS late_rows
FROM price_bars p JOIN commits c ON TRY_CAST(p.Date AS DATE) = c.source_date
WHERE p.arrived_at > c.committed_at
GROUP BY c.source_date, c.committed_at"""

EMPTY_COMMITTED_DAYS_SQL = f"""SELECT day, dayname(day) AS weekday
FROM {_days('2024-03-01', '2024-05-31')}
WHERE day >= {_EXTRACT}
  AND day NOT IN (SELECT DISTINCT TRY_CAST(substr(source_key, 1, 10) AS DATE) FROM price_bars
                  WHERE TRY_CAST(substr(source_key, 1, 10) AS DATE) IS NOT NULL)"""
