"""Search results equal those of scoring every pair."""

import math

import numpy as np
import pytest

from barsmith.llm.vector_search import top_scores, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, asked, k):
    good = [(i, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, x in {i: v for i, v in good if asked(i)}.items():
        scored = sorted((-int(x @ y), i) for i, y in good if i != q and len(y) == len(x))[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    return sorted(out)


@pytest.mark.parametrize("group_vectors, group_queries, block", [(20_000, 2_000, 16), (40, 7, 3)])
def test_results_equal_scoring_all(spark, group_vectors, group_queries, block):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=12) * (0.1 if i % 3 else 1)], "x") for i in range(300)]
    same = rows[7][1]
    rows += [(1000 + i, same, "x") for i in range(60)] + [(2000, [1.0, 2.0], "x"), (2010, [1.0, 3.0], "x")]
    rows += [(3000, None, "x"), (3010, [], "x"), (3020, [None] * 12, "x"), (3030, [math.nan] * 12, "x"), (3040, [math.inf] * 12, "x"), (None, same, "x")]
    vectors = whole_numbers(spark.createDataFrame(rows, SCHEMA))
    got = top_scores(vectors.filter("vec_id % 10 = 0"), vectors, 5, block, group_vectors, group_queries)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0, 5)


def test_fewer_than_k_and_empty(spark):
    two = whole_numbers(spark.createDataFrame([(0, [0.5], ""), (1, [-0.1], "")], SCHEMA))
    assert [tuple(r) for r in top_scores(two.filter("vec_id = 0"), two).collect()] == [(0, 1, 1, -26 * 128)]
    none = two.filter("vec_id > 5")
    assert top_scores(none, none).count() == 0
