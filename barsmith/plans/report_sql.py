"""Reference SQL (DuckDB) for the report and bar-analytics queries.

Each constant states what one query returns, over the stored tables
registered as views under their names. Tests run them beside the Spark jobs.
"""

from __future__ import annotations

from barsmith.sources.csv_sql import CSV_SCAN_SQL

# Complete bars: the nine report columns non-null and prices not NaN.
_COMPLETE = """
    ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
    AND StartPrice IS NOT NULL AND NOT isnan(StartPrice) AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
    AND MinPrice IS NOT NULL AND NOT isnan(MinPrice) AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
    AND TradedVolume IS NOT NULL AND TRY_CAST(Date AS DATE) IS NOT NULL
"""


def _r(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def _daily_ctes(source: str = "price_bars", where: str = "TRUE") -> str:
    return f"""
kept AS (
    SELECT ISIN, TRY_CAST(Date AS DATE) AS Date, Time, StartPrice, MinPrice, MaxPrice, TradedVolume,
           source_key, line_no
    FROM {source} WHERE {_COMPLETE} AND ({where})
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY ISIN, Date ORDER BY Time, source_key, line_no) AS rn_first,
           row_number() OVER (PARTITION BY ISIN, Date ORDER BY Time DESC, source_key DESC, line_no DESC) AS rn_last
    FROM kept
),
daily AS (
    SELECT ISIN, Date,
           max(CASE WHEN rn_first = 1 THEN StartPrice END) AS op,
           max(CASE WHEN rn_last = 1 THEN StartPrice END) AS cl,
           min(MinPrice) AS lo, max(MaxPrice) AS hi,
           CAST(sum(TradedVolume) AS BIGINT) AS vol
    FROM ranked GROUP BY ISIN, Date
),
prev AS (
    SELECT *, lag(cl) OVER (PARTITION BY ISIN ORDER BY Date) AS prev_cl FROM daily
)"""


def report_sql(extract_date: str, where: str = "TRUE", source: str = "price_bars") -> str:
    """The daily report of the complete bars matching ``where``."""
    return f"""WITH {_daily_ctes(source, where)}
SELECT ISIN, Date,
       {_r("op")} AS opening_price_eur, {_r("cl")} AS closing_price_eur,
       {_r("lo")} AS minimum_price_eur, {_r("hi")} AS maximum_price_eur,
       vol AS daily_traded_volume,
       {_r("(cl - prev_cl) / nullif(prev_cl, 0) * 100")} AS change_prev_closing_pct
FROM prev WHERE Date >= DATE '{extract_date}'"""


def filed_between(first: str, last: str) -> str:
    """Rows of files whose key starts with a day from ``first`` to ``last``."""
    return f"TRY_CAST(substr(source_key, 1, 10) AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'"


DAILY_REPORT_SQL = report_sql("2024-03-04")

TRIM_LOOKBACK_SQL = report_sql("2024-04-02")

REPORT_ORDER_SQL = DAILY_REPORT_SQL + "\nORDER BY ISIN, Date"

EMPTY_INPUT_REPORT_SQL = report_sql("2024-03-31", filed_between("2024-03-30", "2024-03-31"))

DAILY_OHLCV_SQL = f"""WITH {_daily_ctes()}
SELECT ISIN, Date, op AS opening_price_eur, cl AS closing_price_eur, lo AS minimum_price_eur,
       hi AS maximum_price_eur, vol AS daily_traded_volume
FROM daily"""

DROP_COLUMNS_SQL = f"""WITH {_daily_ctes()}
SELECT ISIN, Date, op AS opening_price_eur, cl AS closing_price_eur, lo AS minimum_price_eur,
       hi AS maximum_price_eur, vol AS daily_traded_volume,
       (cl - prev_cl) / nullif(prev_cl, 0) * 100 AS change_prev_closing_pct
FROM prev"""

PREVIOUS_CLOSE_SQL = f"""WITH {_daily_ctes()}
SELECT ISIN, Date, cl AS closing_price_eur, prev_cl AS prev_closing_price FROM prev"""

PERCENT_CHANGE_SQL = f"""WITH {_daily_ctes()}
SELECT ISIN, Date, (cl - prev_cl) / nullif(prev_cl, 0) * 100 AS change_prev_closing_pct FROM prev"""

OPENING_PRICE_SQL = f"""WITH {_daily_ctes()}
SELECT source_key, line_no, ISIN, Date,
       first_value(StartPrice) OVER (PARTITION BY ISIN, Date ORDER BY Time, source_key, line_no) AS opening_price_eur
FROM kept"""

CLOSING_PRICE_SQL = f"""WITH {_daily_ctes()}
SELECT source_key, line_no, ISIN, Date,
       first_value(StartPrice) OVER (PARTITION BY ISIN, Date ORDER BY Time DESC, source_key DESC, line_no DESC)
           AS closing_price_eur
FROM kept"""

SELECT_COLUMNS_SQL = """SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
FROM price_bars"""

DROP_INCOMPLETE_ROWS_SQL = f"""SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
FROM price_bars
WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
  AND StartPrice IS NOT NULL AND NOT isnan(StartPrice) AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
  AND MinPrice IS NOT NULL AND NOT isnan(MinPrice) AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
  AND TradedVolume IS NOT NULL"""

RENAME_COLUMNS_SQL = f"""SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice AS minimum_price_eur,
       MaxPrice AS maximum_price_eur, TradedVolume AS daily_traded_volume
FROM ({DROP_INCOMPLETE_ROWS_SQL})"""

ROUND_MEASURES_SQL = f"""SELECT source_key, line_no, {_r("StartPrice")} AS StartPrice, {_r("MaxPrice")} AS MaxPrice,
       {_r("MinPrice")} AS MinPrice, {_r("EndPrice")} AS EndPrice
FROM price_bars"""

SCAN_DATE_RANGE_SQL = f"SELECT * FROM price_bars WHERE {filed_between('2024-04-08', '2024-04-12')}"

HOURLY_OHLCV_SQL = f"""WITH {_daily_ctes()},
hourly AS (
    SELECT *, CAST(substr(Time, 1, 2) AS INTEGER) AS hour FROM kept
),
hranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY ISIN, Date, hour ORDER BY Time, source_key, line_no) AS f,
           row_number() OVER (PARTITION BY ISIN, Date, hour ORDER BY Time DESC, source_key DESC, line_no DESC) AS l
    FROM hourly
)
SELECT ISIN, Date, hour,
       max(CASE WHEN f = 1 THEN StartPrice END) AS open, max(CASE WHEN l = 1 THEN StartPrice END) AS close,
       min(MinPrice) AS low, max(MaxPrice) AS high, CAST(sum(TradedVolume) AS BIGINT) AS volume,
       count(*) AS bars
FROM hranked GROUP BY ISIN, Date, hour"""


def _period_sql(period: str, name: str, with_change: bool) -> str:
    change = ""
    if with_change:
        change = f""",
       {_r("(close - lag(close) OVER (PARTITION BY ISIN ORDER BY {n})) / nullif(lag(close) OVER (PARTITION BY ISIN ORDER BY {n}), 0) * 100".format(n=name))} AS change_prev_month_pct"""
    return f"""WITH {_daily_ctes()},
periods AS (
    SELECT ISIN, CAST(date_trunc('{period}', Date) AS DATE) AS {name},
           arg_min(op, Date) AS open, arg_max(cl, Date) AS close, min(lo) AS low, max(hi) AS high,
           CAST(sum(vol) AS BIGINT) AS volume, CAST(count(*) AS INTEGER) AS trading_days
    FROM daily GROUP BY ISIN, {name}
)
SELECT ISIN, {name}, {_r("open")} AS open, {_r("close")} AS close, {_r("low")} AS low, {_r("high")} AS high,
       volume, trading_days{change}
FROM periods"""


WEEKLY_OHLCV_SQL = _period_sql("week", "week_start", False)

MONTHLY_OHLCV_SQL = _period_sql("month", "month_start", True)

ON_TIME_DAILY_OHLCV_SQL = f"""WITH rows AS (
    SELECT *, TRY_CAST(Date AS DATE) AS d,
           coalesce(arrived_at <= CAST(TRY_CAST(Date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR, FALSE) AS on_time,
           ({_COMPLETE}) AS complete
    FROM price_bars WHERE ISIN IS NOT NULL AND TRY_CAST(Date AS DATE) IS NOT NULL
),
ok AS (
    SELECT *,
           row_number() OVER (PARTITION BY ISIN, d ORDER BY Time, source_key, line_no) AS f,
           row_number() OVER (PARTITION BY ISIN, d ORDER BY Time DESC, source_key DESC, line_no DESC) AS l
    FROM rows WHERE on_time AND complete
),
measures AS (
    SELECT ISIN, d, max(CASE WHEN f = 1 THEN StartPrice END) AS op, max(CASE WHEN l = 1 THEN StartPrice END) AS cl,
           min(MinPrice) AS lo, max(MaxPrice) AS hi, CAST(sum(TradedVolume) AS BIGINT) AS vol
    FROM ok GROUP BY ISIN, d
),
late AS (
    SELECT ISIN, d, CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_rows FROM rows GROUP BY ISIN, d
)
SELECT m.ISIN, m.d AS Date, op AS opening_price_eur, cl AS closing_price_eur, lo AS minimum_price_eur,
       hi AS maximum_price_eur, vol AS daily_traded_volume, late_rows
FROM measures m JOIN late USING (ISIN, d)"""

EXACT_DUPLICATE_BARS_SQL = """SELECT source_key, line_no, count(*) AS copies
FROM price_bars GROUP BY source_key, line_no HAVING count(*) > 1"""

_INCOMPLETE = """(ISIN IS NULL OR Mnemonic IS NULL OR Date IS NULL OR Time IS NULL OR StartPrice IS NULL
  OR EndPrice IS NULL OR MinPrice IS NULL OR MaxPrice IS NULL OR TradedVolume IS NULL)"""

BAR_QUALITY_BY_FILE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM price_bars)
SELECT source_key, TRY_CAST(substr(source_key, 1, 10) AS DATE) AS folder_date,
       (SELECT count(*) FROM price_bars p WHERE p.source_key = f.source_key) AS rows,
       (SELECT count(*) FROM price_bars p WHERE p.source_key = f.source_key) - count(*) AS repeated_rows,
       (SELECT count(*) FROM price_bars p WHERE p.source_key = f.source_key AND {_INCOMPLETE}) AS incomplete_rows,
       (SELECT count(*) FROM price_bars p WHERE p.source_key = f.source_key AND TRY_CAST(p.Date AS DATE) IS NOT NULL
            AND TRY_CAST(p.Date AS DATE) <> TRY_CAST(substr(p.source_key, 1, 10) AS DATE)) AS misfiled_rows
FROM d f GROUP BY source_key"""

MISFILED_BARS_SQL = """SELECT DISTINCT source_key, line_no, ISIN, TRY_CAST(Date AS DATE) AS Date,
       TRY_CAST(substr(source_key, 1, 10) AS DATE) AS folder_date
FROM price_bars
WHERE TRY_CAST(Date AS DATE) IS NOT NULL AND TRY_CAST(Date AS DATE) <> TRY_CAST(substr(source_key, 1, 10) AS DATE)"""

BAR_VALIDATION_QUARANTINE_SQL = f"""WITH flagged AS (
    SELECT DISTINCT source_key, line_no, list_filter([
        CASE WHEN {_INCOMPLETE} THEN 'incomplete' END,
        CASE WHEN MinPrice > MaxPrice THEN 'low_above_high' END,
        CASE WHEN TradedVolume < 0 THEN 'negative_volume' END,
        CASE WHEN StartPrice <= 0 OR EndPrice <= 0 OR MinPrice <= 0 OR MaxPrice <= 0 THEN 'non_positive_price' END,
        CASE WHEN StartPrice < MinPrice OR StartPrice > MaxPrice OR EndPrice < MinPrice OR EndPrice > MaxPrice
             THEN 'outside_range' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM price_bars
)
SELECT * FROM flagged WHERE len(reasons) > 0"""

LATE_FILE_ARRIVALS_SQL = """WITH readable AS (
    SELECT *, TRY_CAST(substr(source_key, 1, 10) AS DATE) AS folder_date,
           string_split(source_key, '/')[-1] AS name
    FROM source_files
)
SELECT source_key, folder_date, last_modified, CAST(date_diff('day', folder_date, CAST(last_modified AS DATE)) AS INTEGER) AS days_late
FROM readable
WHERE source_key LIKE '%.csv' AND size_bytes > 0 AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')
  AND last_modified > CAST(folder_date + 1 AS TIMESTAMP) + INTERVAL 6 HOUR"""

FILE_MANIFEST_SQL = "SELECT source_key, size_bytes FROM source_files WHERE starts_with(source_key, '2024-04-1')"

INSTRUMENT_DAY_COVERAGE_SQL = """WITH dated AS (
    SELECT ISIN, TRY_CAST(Date AS DATE) AS Date FROM price_bars WHERE TRY_CAST(Date AS DATE) IS NOT NULL
),
cal AS (SELECT DISTINCT Date FROM dated),
spans AS (
    SELECT ISIN, min(Date) AS first_date, max(Date) AS last_date, CAST(count(DISTINCT Date) AS INTEGER) AS trading_days
    FROM dated WHERE ISIN IS NOT NULL GROUP BY ISIN
)
SELECT ISIN, first_date, last_date, trading_days,
       CAST((SELECT count(*) FROM cal WHERE cal.Date BETWEEN first_date AND last_date) - trading_days AS INTEGER)
           AS missing_days
FROM spans"""

FORWARD_FILLED_CLOSES_SQL = f"""WITH report AS ({DAILY_REPORT_SQL}),
days AS (SELECT DISTINCT Date FROM report),
spans AS (SELECT ISIN, min(Date) AS f, max(Date) AS l FROM report GROUP BY ISIN),
grid AS (SELECT s.ISIN, d.Date FROM spans s JOIN days d ON d.Date BETWEEN s.f AND s.l)
SELECT g.ISIN, g.Date,
       last_value(r.closing_price_eur IGNORE NULLS) OVER (PARTITION BY g.ISIN ORDER BY g.Date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_price_eur,
       r.closing_price_eur IS NULL AS is_filled
FROM grid g LEFT JOIN report r ON r.ISIN = g.ISIN AND r.Date = g.Date"""

TOP_MOVERS_PER_DAY_SQL = f"""WITH report AS ({DAILY_REPORT_SQL}),
ranked AS (
    SELECT Date, CAST(row_number() OVER (PARTITION BY Date ORDER BY abs(change_prev_closing_pct) DESC, ISIN) AS INTEGER) AS rank,
           ISIN, change_prev_closing_pct
    FROM report WHERE change_prev_closing_pct IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5"""

TOP_VOLUME_PER_DAY_SQL = f"""WITH report AS ({DAILY_REPORT_SQL}),
ranked AS (
    SELECT Date, CAST(row_number() OVER (PARTITION BY Date ORDER BY daily_traded_volume DESC, ISIN) AS INTEGER) AS rank,
           ISIN, daily_traded_volume
    FROM report
)
SELECT * FROM ranked WHERE rank <= 10"""

# The stored ledger's extract date for the standard window 2024-03-01 to 2024-05-31.
_EXTRACT = """(SELECT min(d) FROM (
    SELECT CAST(generate_series AS DATE) AS d
    FROM generate_series(DATE '2024-03-01', DATE '2024-05-31', INTERVAL 1 DAY)
) WHERE d NOT IN (SELECT TRY_CAST(source_date AS DATE) FROM processing_ledger WHERE source_date IS NOT NULL))"""


def incremental_report_sql(source: str = "price_bars") -> str:
    """The standard incremental run's report, with its extract date taken
    from the stored ledger."""
    base = report_sql("2000-01-01", f"TRY_CAST(substr(source_key, 1, 10) AS DATE) BETWEEN {_EXTRACT} - 1 AND DATE '2024-05-31'", source)
    return f"SELECT * FROM ({base}) WHERE Date >= {_EXTRACT}"


INCREMENTAL_RUN_SQL = incremental_report_sql()

FIRST_RUN_BACKFILL_SQL = report_sql("2024-05-20", filed_between("2024-05-19", "2024-05-31"))

FIRST_RUN_LOOKBACK3_SQL = report_sql("2024-05-20", filed_between("2024-05-17", "2024-05-31"))

CONFIGURED_COLUMN_ROLES_SQL = f"""SELECT ISIN AS isin, Date AS date, opening_price_eur, closing_price_eur,
       minimum_price_eur, maximum_price_eur, daily_traded_volume, change_prev_closing_pct
FROM ({DAILY_REPORT_SQL})"""

REPORT_PARTITIONED_WRITE_SQL = f"""SELECT * FROM ({DAILY_REPORT_SQL}) WHERE Date < {_EXTRACT}
UNION ALL SELECT * FROM ({INCREMENTAL_RUN_SQL})"""

REPORT_UPSERT_MERGE_SQL = f"""WITH a AS ({report_sql("2024-03-04", filed_between("2024-03-01", "2024-04-15"))}),
b AS ({INCREMENTAL_RUN_SQL})
SELECT *, TIMESTAMP '2024-04-16 06:00:00' AS loaded_at FROM a WHERE (ISIN, Date) NOT IN (SELECT (ISIN, Date) FROM b)
UNION ALL SELECT *, TIMESTAMP '2024-06-01 06:00:00' AS loaded_at FROM b"""

RESUME_AFTER_CRASH_SQL = f"""SELECT TIMESTAMP '2024-06-01 06:00:00' AS run_time, * FROM ({INCREMENTAL_RUN_SQL})
UNION ALL SELECT TIMESTAMP '2024-06-01 06:30:00' AS run_time, * FROM ({INCREMENTAL_RUN_SQL})"""

STREAMING_FILE_ARRIVALS_SQL = """SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(DISTINCT source_key) AS files,
       count(*) AS rows
FROM price_bars GROUP BY 1"""

GUARDED_WRITE_SQL = """SELECT * FROM (VALUES (1, 'csv', FALSE, FALSE), (2, 'wrong_format', FALSE, FALSE),
    (3, 'wrong_format', FALSE, TRUE), (4, 'parquet', TRUE, FALSE)) AS t("case", format, written, raised)"""

PUBLISH_SNAPSHOT_SQL = f"""SELECT s AS snapshot, (SELECT count(*) FROM ({DAILY_REPORT_SQL})) AS rows
FROM (VALUES ('daily_report1_20240601_060000.parquet'), ('daily_report1_20240602_060000.parquet')) AS t(s)"""

DAILY_VWAP_SQL = f"""SELECT ISIN, TRY_CAST(Date AS DATE) AS Date,
       {_r("sum((MinPrice + MaxPrice + EndPrice) / 3.0 * TradedVolume) / nullif(sum(TradedVolume), 0)")} AS vwap_eur,
       CAST(sum(TradedVolume) AS BIGINT) AS daily_traded_volume, count(*) AS bars
FROM price_bars WHERE {_COMPLETE}
GROUP BY ISIN, TRY_CAST(Date AS DATE)"""

_BAR_COLS = "ISIN, Mnemonic, TRY_CAST(Date AS DATE) AS Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume, source_key, line_no"

# The second venue's parsed CSV bars, and both venues stacked by name.
_CSV_BARS = f"(SELECT {_BAR_COLS} FROM ({CSV_SCAN_SQL}) AS csv_bars)"
_BOTH_VENUES = f"(SELECT {_BAR_COLS} FROM price_bars UNION ALL SELECT * FROM {_CSV_BARS})"

CSV_DAILY_REPORT_SQL = report_sql("2024-03-04", source=_CSV_BARS)

CSV_INCREMENTAL_RUN_SQL = incremental_report_sql(_CSV_BARS)

COMBINED_VENUE_REPORT_SQL = report_sql("2024-03-04", source=_BOTH_VENUES)

LEDGER_HEADER_ONLY_SQL = report_sql("2024-03-04", filed_between("2024-03-03", "2024-05-31"))
