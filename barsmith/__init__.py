"""barsmith: incremental market-data reporting on Apache Spark.

Intraday price bars are reduced to one row per instrument and trading day
(open, close, low, high, volume and the change against the previous close),
published as Parquet or CSV snapshots, and tracked in a ledger of processed
dates so each run resumes from the earliest missing day.

Every step is a plain function from DataFrame to DataFrame built on Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
scan and plan partial aggregation before each shuffle.
"""

from barsmith.roles import SourceRoles, TargetRoles
from barsmith.plans.report import daily_report

__all__ = ["SourceRoles", "TargetRoles", "daily_report"]
