"""Properties: the report equals a brute-force computation on random bars, and
split incremental runs equal one run when the look-back covers the gaps."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barsmith.functions.dates import parse_iso_date
from barsmith.plans.incremental import RunSettings, run_incremental, snapshot_or_empty
from barsmith.plans.report import daily_report
from tests.builders import bars, report_rows

DATES = ["2024-01-02", "2024-01-03", "2024-01-05"]
price = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.integers(-5, 4000).map(lambda x: x / 1000))
bar = st.tuples(
    st.sampled_from(["A", "B", "a", "A "]),
    st.one_of(st.none(), st.just("M")),
    st.one_of(st.none(), st.sampled_from(DATES)),
    st.one_of(st.none(), st.sampled_from(["09:00", "09:01", "10:00"])),
    price,
    price,
    price,
    price,
    st.one_of(st.none(), st.integers(0, 1000)),
)


def rint2(x):
    if x is None:
        return None
    r = round(x * 100) / 100
    return 0.0 if r == 0 else r


def brute_force_report(rows, extract):
    kept = []
    for i, r in enumerate(rows):
        if any(v is None for v in r) or any(isinstance(v, float) and math.isnan(v) for v in r[4:8]):
            continue
        kept.append((r, i + 1))
    days = {}
    for r, line in kept:
        days.setdefault((r[0], r[2]), []).append((r, line))
    daily = {}
    for key, group in days.items():
        # Bars are filed as "<date>/<date>_bars.csv", so one day's bars share a
        # key and line order breaks time ties.
        ordered = sorted(group, key=lambda g: (g[0][3], g[1]))
        daily[key] = (
            ordered[0][0][4],
            ordered[-1][0][4],
            min(g[0][6] for g in group),
            max(g[0][7] for g in group),
            sum(g[0][8] for g in group),
        )
    out = []
    for isin in sorted({k[0] for k in daily}):
        prev = None
        for date in sorted(d for i, d in daily if i == isin):
            op, cl, lo, hi, vol = daily[(isin, date)]
            change = None if prev in (None, 0.0) else (cl - prev) / prev * 100
            if date >= extract:
                out.append((isin, date, rint2(op), rint2(cl), rint2(lo), rint2(hi), vol, rint2(change)))
            prev = cl
    return sorted(out, key=lambda r: (r[0].encode(), r[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=0, max_size=14))
def test_report_equals_brute_force(spark, rows):
    got = sorted(report_rows(daily_report(bars(spark, rows), "2024-01-03")), key=lambda r: (r[0].encode(), r[1]))
    assert got == brute_force_report(rows, "2024-01-03")


def test_split_runs_equal_one_run(spark, tmp_path):
    rows = []
    for day, p in (("2024-01-01", 10.0), ("2024-01-02", 11.0), ("2024-01-03", 12.5), ("2024-01-04", 12.0), ("2024-01-05", 13.0)):
        for isin in ("A", "B"):
            rows.append((isin, "M", day, "09:00", p, p, p - 1, p + 1, 5))
    table = bars(spark, rows)
    one = RunSettings.of("2024-01-02", "2024-01-05", "2024-01-06 06:00:00")
    single = run_incremental(spark, table, str(tmp_path / "l1"), str(tmp_path / "r1/r_"), one)
    expected = sorted(report_rows(snapshot_or_empty(spark, single, one)))
    parts = []
    for as_of, stamp in (("2024-01-03", "2024-01-04 06:00:00"), ("2024-01-05", "2024-01-06 06:00:00")):
        s = RunSettings.of("2024-01-02", as_of, stamp)
        outcome = run_incremental(spark, table, str(tmp_path / "l2"), str(tmp_path / "r2/r_"), s)
        parts += report_rows(snapshot_or_empty(spark, outcome, s))
    assert sorted(parts) == expected


field_text = st.text(alphabet=st.sampled_from(list('ab ,;"xé')), max_size=6)


def encode_csv(fields, sep):
    """Write fields as one CSV line: quote a field holding the separator, a
    quote or an outer space, doubling quotes inside it."""
    out = []
    for f in fields:
        if sep in f or '"' in f or f != f.strip() or f == "":
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return sep.join(out)


def test_only_whole_iso_dates_are_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-01-1 ", "2024-01-1T", " 024-01-01", "2024-1-011", "2024-01-0x", "2024-01-0٣", "+024-01-01", "2024-0--01", "2024-01-011", None]
    parsed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_iso_date("t").alias("d"))
    assert [str(r.d) for r in parsed.orderBy("i").collect()] == ["2024-02-29"] + ["None"] * 11
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "translate" not in plan  # it costs more than all other tests of the shape
