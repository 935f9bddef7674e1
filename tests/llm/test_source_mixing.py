"""Every source keeps its share to within one block, and every row is placed."""

import pytest

from barsmith.llm.source_mixing import mix_sources, one_period

SCHEMA = "doc_id long, text string, source string, slot string"


@pytest.mark.parametrize("units", [{"a": 1}, {"a": 5, "b": 1, "c": 3}, {"a": 1, "b": 1, "c": 1}, {"a": 97, "b": 2, "c": 30, "d": 1}])
def test_deviation_stays_below_one_block(units):
    total, had = sum(units.values()), dict.fromkeys(units, 0)
    for source, block, slot in one_period(units):
        assert block == had[source]
        had[source] += 1
        for name, u in units.items():
            assert abs(had[name] - (slot + 1) * u / total) < 1
    assert had == units


def test_documents_follow_the_schedule(spark):
    rows = [(i, "x" * (50 + i % 7), "ab"[i % 3 == 0], "old") for i in range(900)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 3}, other=2, block_chars=500).collect()
    assert sorted(r.doc_id for r in got) == list(range(900))
    for name, u in ("a", 3), ("b", 2):
        own = sorted((r.offset, r.text, r.slot, r.block, r.release, r.deadline) for r in got if r.source == name)
        at = 0
        for offset, text, slot, block, release, deadline in own:
            assert (offset, block) == (at, at // 500) and release <= slot < deadline
            assert (release, deadline) == (block * 5 // u, -(-(block + 1) * 5 // u))
            at += len(text)
    assert len({(r.slot, r.source) for r in got}) == len({r.slot for r in got})


def test_odd_rows(spark):
    rows = [(1, None, None, ""), (1, None, None, ""), (None, "", "", None), (2, "y" * 100_000, "a", ""), (3, "z", "a", ""), (3, "z", "a", "")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), {}, block_chars=10)
    assert got.count() == len(rows) and dict(got.dtypes)["slot"] == "bigint"
    assert mix_sources(spark.createDataFrame([], SCHEMA), {"a": 2}).count() == 0


def test_weights_are_checked(spark):
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame([(1, "a", "a", "")], SCHEMA), {"a": 0})


def test_plan_is_native(spark, capsys):
    mix_sources(spark.createDataFrame([(1, "a", "a", "")], SCHEMA), {}).explain()
    assert not any(word in capsys.readouterr().out for word in ("Python", "Pandas", "Arrow", "CartesianProduct"))
