import itertools
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import co_occurrence_counts, first_non_null_description, position_in_group
from tillroll.operators.pairs import _count_unit_pairs
from tillroll.operators.ranking import percent_rank_by


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40))
def test_percent_rank_matches_window_function(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    for descending in (False, True):
        ours = {r["id"]: r["pr"] for r in percent_rank_by(df, "v", "pr", descending, buckets=4).collect()}
        order = F.col("v").desc() if descending else F.col("v").asc()
        ref = {r["id"]: r["pr"] for r in df.withColumn("pr", F.percent_rank().over(Window.orderBy(order))).collect()}
        assert ours == ref


def test_position_in_group_matches_row_number(spark):
    rnd = random.Random(5)
    rows = [(f"f{rnd.randint(0, 3)}", n) for n in rnd.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "g string, o bigint")
    ours = {(r["g"], r["o"]): r["pos"] for r in position_in_group(df, "g", "o", "pos", start=2, bucket_width=37).collect()}
    ref = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o")) + 1)
    assert ours == {(r["g"], r["o"]): r["pos"] for r in ref.collect()}


def test_first_non_null_follows_the_default_frame(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)
    rows = [("A", None, None), ("A", t1, None), ("A", t1, "zeta"), ("A", t1, "alpha"), ("A", t2, "beta"),
            ("B", t1, None), ("B", t2, "late"), ("C", None, "undated"), ("C", t2, None)]
    df = spark.createDataFrame(rows, "stock_code string, invoice_date timestamp_ntz, description string")
    got = sorted((r[0], r[1] or dt.datetime.min, r[2] or "", r[3]) for r in first_non_null_description(df).collect())
    assert [g[3] for g in got] == [None, "alpha", "alpha", "alpha", "alpha", None, "late", "undated", "undated"]


def _brute_force_pairs(rows):
    members = {}
    for g, i in rows:
        if g is not None and i is not None:
            members.setdefault(g, set()).add(i)
    counts = {}
    for items in members.values():
        for a, b in itertools.combinations(sorted(items, key=lambda s: s.encode()), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_co_occurrence_counts_split_large_groups_exactly(spark):
    rnd = random.Random(3)
    catalogue = [f"P{n:03d}" for n in range(60)] + ["é-1", "Z", "z", "85123A", "85123a"]
    rows = [(f"c{rnd.randint(0, 30)}", rnd.choice(catalogue)) for _ in range(500)]
    # one hot group holding most of the catalogue, repeated rows and NULLs on both sides
    rows += [("hot", code) for code in catalogue] * 2
    rows += [(None, "P001"), ("c1", None), (None, None), ("solo", "P002")]
    df = spark.createDataFrame(rows, "g string, i string")
    expected = _brute_force_pairs(rows)
    for block_items, batch in ((4, 7), (1000, 4_000_000)):
        got = co_occurrence_counts(df, "g", "i", block_items=block_items, pairs_per_task=50, pairs_per_batch=batch)
        assert {(r["item_a"], r["item_b"]): r["groups"] for r in got.collect()} == expected


def test_partial_pair_counts_do_not_grow_with_the_groups():
    groups = pd.DataFrame({"low": 0, "high": 0, "share": 0, "left": [[2, 0, 1]] * 500, "right": [[]] * 500})
    found = pd.concat(_count_unit_pairs([groups, groups], width=3, budget=10))
    assert found[["place_a", "place_b", "groups"]].values.tolist() == [[0, 1, 1000], [0, 2, 1000], [1, 2, 1000]]
