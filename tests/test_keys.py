"""Dense keys are 1..N in the total order under any partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_dense_keys
from tessera.operators.ranking import competition_rank, top_ranked


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_keys_match_a_global_row_number(spark, partitions):
    # Values with repeats, NULLs and a hot value.
    rows = [(i % 37 if i % 5 else None, f"k{i % 11}") for i in range(2000)] + [(7, "hot")] * 500
    df = spark.createDataFrame(rows, "a int, b string").repartition(partitions)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    keyed = assign_dense_keys(df, order, "k", partitions=partitions)
    assert keyed.rows == len(rows)
    got = sorted((r.a is None, r.a, r.b, r.k) for r in keyed.frame.collect())
    ref = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    want = sorted((r.a is None, r.a, r.b, r.k) for r in ref.collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    # Equal rows may swap keys, so compare the key set per distinct row.
    def groups(rows):
        out = {}
        for isnull, a, b, k in rows:
            out.setdefault((isnull, a, b), set()).add(k)
        return out
    assert groups(got) == groups(want)
    assert sorted(r[3] for r in got) == list(range(1, len(rows) + 1))


def test_competition_rank_and_top_ranked(spark):
    vals = [5, 3, 3, 9, None, 1, 9, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    ranked = {r.id: r.r for r in competition_rank(df, F.col("v").asc_nulls_last(), "v", "r").collect()}
    brute = {i: 1 + sum(1 for w in vals if w is not None and v is not None and w < v) if v is not None
             else 1 + sum(1 for w in vals if w is not None) for i, v in enumerate(vals)}
    assert ranked == brute
    top = {r.id: r.rank for r in top_ranked(df, "v", 3).collect()}
    # Descending ranks: 9, 9 share 1; 5 is 3; the three 3s are 4 and fall outside.
    assert top == {3: 1, 6: 1, 0: 3}
