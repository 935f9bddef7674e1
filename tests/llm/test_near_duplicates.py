"""Groups equal those of comparing all pairs of full shingle sets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.near_duplicates import leader_tasks, near_duplicate_groups, remaining_tasks


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, limit):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    names = sorted(sets)
    for n, a in enumerate(names):
        for b in names[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= limit * len(x | y):
                a1, b1 = sorted((find(a), find(b)))
                root[b1] = a1
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up(seed=3):
    """Texts of random words with chains and families of copies at all similarities."""
    rng = random.Random(seed)
    words = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE\x0btwo"), (6, "one two three four five"), (7, "One two three four five"), (None, "one two"), (8, "x" * 50_000)]
    n = 100
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([30, 120, 400]))
        family = [text]
        for _ in range(rng.choice([1, 5, 40])):
            copy = list(rng.choice(family))
            for _ in range(rng.randint(0, len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            family.append(copy)
        rows += [(n := n + 1, " ".join(t)) for t in family]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block, limit", [(6, {}), (256, {}), (6, {"similarity": 80, "rows": 6})])
def test_groups_equal_comparing_all_pairs(spark, block, limit):
    rows = made_up()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(4)
    got = near_duplicate_groups(df, block=block, **limit).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == brute(rows, limit.get("similarity", 85))
    assert len(got) == len(rows) and [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_work_grows_with_the_family(spark):
    def sets_compared(members):
        cells = spark.range(members).select(F.lit(0).alias("component"), F.col("id").alias("node"), F.lit(5).alias("cell"))
        labels = cells.withColumn("label", F.when(F.col("node") % 1000 == 7, F.col("node")).otherwise(0))
        bands = cells.select("node", F.array(F.lit(1)).alias("bands"))
        return leader_tasks(cells, 256).count(), remaining_tasks(labels, bands, 256).count()

    for small, large in zip(sets_compared(10_000), sets_compared(20_000)):
        assert 0 < small < 20_000 and large < 2.3 * small


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 90)] + [(5, 5), (200, 90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), 7: 7, **dict.fromkeys(range(20, 90), 7), 90: 90, 200: 90}
