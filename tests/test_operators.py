"""Distributed operators against brute-force versions on small made rows."""

import random

from lakeforge.operators import dedup
from lakeforge.operators.hierarchy import walk_chains
from lakeforge.operators.ranking import competition_rank
from lakeforge.plans.approx import frequent_items
from lakeforge.plans.quality import duplicate_profile


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(30))) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for desc in (False, True):
        got = {r.id: r.rank for r in competition_rank(df, "v", "rank", descending=desc,
                                                      partitions=5).collect()}
        for i, v in enumerate(values):
            if v is None:
                assert got[i] is None
            else:
                before = sum(1 for w in values if w is not None and (w > v if desc else w < v))
                assert got[i] == before + 1


def test_walk_chains_cycles_and_broken(spark):
    # 1 top; 2->1; 3->2; 4->99 (unknown); 5->6->7->5 cycle; 8->5
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 7), (7, 5), (8, 5)]
    df = spark.createDataFrame(rows, "staff_id bigint, manager_id bigint")
    got = {r.staff_id: (r.depth, r.top_id, r.broken, r.in_cycle, list(r.path))
           for r in walk_chains(df).collect()}
    assert got[1] == (0, 1, False, False, [1])
    assert got[3] == (2, 1, False, False, [3, 2, 1])
    assert got[4] == (0, 4, True, False, [4])
    assert got[5] == (2, 7, False, True, [5, 6, 7])
    assert got[8] == (3, 7, False, True, [8, 5, 6, 7])


def test_frequent_items_bounds(spark):
    rng = random.Random(3)
    # A hot item holding a third of the rows, a few warm ones and a long tail.
    items = [1] * 3000 + [2] * 400 + [3] * 150 + [rng.randrange(100, 5000) for _ in range(5450)]
    df = spark.createDataFrame([(i,) for i in items], "product_id long").repartition(6)
    n = len(items)
    got = {r.product_id: r.est_lines for r in
           frequent_items(df, "product_id", 0.01, 0.001).collect()}
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_hll_exact_for_small_groups(spark):
    from lakeforge.plans.approx import approx_distinct
    df = spark.createDataFrame([(g, c) for g in range(5) for c in range(g * 10)],
                               "g int, c bigint")
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct("c").alias("n")).collect()}
    assert got == {g: g * 10 for g in range(1, 5)}


def test_same_rows_counts_copies(spark):
    from lakeforge.plans import quality
    rows = lambda *given: spark.createDataFrame(given, "a int, b string")
    some = rows((1, "x"), (1, "x"), (2, None), (None, None))
    assert quality.same_rows(some, rows((None, None), (1, "x"), (2, None), (1, "x")))
    assert not quality.same_rows(some, rows((None, None), (1, "x"), (2, None), (2, None)))
    assert not quality.same_rows(some, some.limit(0)) and quality.same_rows(some.limit(0), some.limit(0))


def test_more_tasks_share_the_rows_of_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(dedup, "MOST_ROWS", 100)
    rows = spark.range(3000).selectExpr("id % 2000 as id", "if(id % 3 = 0, null, id % 7) as n").union(
        spark.sql("select null, null from range(5)"))
    found = dedup.distinct_rows(rows)
    assert found.rdd.getNumPartitions() == 31  # a fixed number would give each task more rows of a larger table
    assert found.count() == rows.distinct().count()


def test_versions_are_counted_per_key(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "a", 2), (2, "a", 1), (2, "b", 1), (None, "a", 1), (None, None, 1)],
                                 "id int, name string, ingested_at int")
    assert duplicate_profile("t", rows, ["id"]).collect() == [("t", 7, 6, 3, 2)]
    assert duplicate_profile("t", rows.limit(0), ["id"]).collect() == [("t", 0, 0, 0, 0)]
