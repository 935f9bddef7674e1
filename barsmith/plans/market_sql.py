"""Reference SQL (DuckDB) for the queries of ``market_jobs`` and for corrected reports."""

from __future__ import annotations

from barsmith.plans.report_sql import _COMPLETE, _CSV_BARS, _daily_ctes, report_sql

VENUE_PRICE_COMPARISON_SQL = f"""WITH main AS (
    SELECT ISIN, TRY_CAST(Date AS DATE) AS Date, Time, StartPrice, source_key, line_no FROM price_bars WHERE {_COMPLETE} AND StartPrice > 0),
second AS (
    SELECT row_number() OVER () AS id, ISIN, TRY_CAST(Date AS DATE) AS Date, Time, StartPrice FROM {_CSV_BARS} WHERE {_COMPLETE} AND StartPrice > 0),
paired AS (
    SELECT s.*, m.StartPrice AS other, row_number() OVER (PARTITION BY s.id ORDER BY m.Time DESC, m.source_key DESC, m.line_no DESC) AS rn
    FROM second s LEFT JOIN main m ON m.ISIN = s.ISIN AND m.Date = s.Date AND m.Time <= s.Time)
SELECT ISIN, Date, count(other) AS matched_bars, count(*) - count(other) AS unmatched_bars,
       avg(abs(StartPrice - other) / other * 100) AS mean_diff_pct, max(abs(StartPrice - other) / other * 100) AS max_diff_pct
FROM paired WHERE rn = 1 GROUP BY ISIN, Date"""

TREND_AND_RISK_INDICATORS_SQL = f"""WITH {_daily_ctes()},
changes AS (SELECT *, (cl - prev_cl) / nullif(prev_cl, 0) * 100 AS change FROM prev),
framed AS (
    SELECT *, count(*) OVER d5 AS n5, count(*) OVER d20 AS n20, count(change) OVER d20 AS changes20, avg(cl) OVER d5 AS a5, avg(cl) OVER d20 AS a20,
           stddev_samp(change) OVER d20 AS s20, max(cl) OVER (PARTITION BY ISIN ORDER BY Date) AS top
    FROM changes
    WINDOW d5 AS (PARTITION BY ISIN ORDER BY Date ROWS 4 PRECEDING), d20 AS (PARTITION BY ISIN ORDER BY Date ROWS 19 PRECEDING))
SELECT ISIN, Date, cl AS closing_price_eur, CASE WHEN n5 = 5 THEN a5 END AS average_5, CASE WHEN n20 = 20 THEN a20 END AS average_20,
       CASE WHEN changes20 = 20 THEN s20 END AS volatility_20, CASE WHEN top > 0 THEN (cl - top) / top * 100 END AS drawdown_pct
FROM framed"""

_CLEAN = "(SELECT * REPLACE (upper(trim(ISIN)) AS ISIN) FROM price_bars)"


def _name(column: str) -> str:
    return f"""(SELECT ISIN, {column} FROM (SELECT ISIN, {column}, row_number() OVER (PARTITION BY ISIN ORDER BY count(*) DESC, {column}) AS rn
    FROM {_CLEAN} WHERE {column} IS NOT NULL GROUP BY ISIN, {column}) WHERE rn = 1)"""


NAMED_DAILY_REPORT_SQL = f"""SELECT r.ISIN, r.Date, d.SecurityDesc, t.SecurityType, c.Currency, r.* EXCLUDE (ISIN, Date)
FROM ({report_sql("2024-03-04", source=_CLEAN)}) r LEFT JOIN {_name("SecurityDesc")} d ON d.ISIN = r.ISIN
LEFT JOIN {_name("SecurityType")} t ON t.ISIN = r.ISIN LEFT JOIN {_name("Currency")} c ON c.ISIN = r.ISIN"""

CORRECTED_REPORT_SQL = f"""WITH report AS ({report_sql("0001-01-01")}),
committed AS (
    SELECT TRY_CAST(source_date AS DATE) AS day, max(TRY_CAST(datetime_of_processing AS TIMESTAMP)) AS committed_at FROM processing_ledger GROUP BY 1),
late AS (
    SELECT DISTINCT ISIN, day FROM (SELECT ISIN, TRY_CAST(Date AS DATE) AS traded, arrived_at FROM price_bars WHERE {_COMPLETE} AND contains(source_key, '/corrections/'))
    JOIN committed ON day = traded WHERE arrived_at > committed_at)
SELECT r.*, l.ISIN IS NOT NULL AS corrected FROM report r JOIN committed c ON c.day = r.Date LEFT JOIN late l ON l.ISIN = r.ISIN AND l.day = r.Date"""
