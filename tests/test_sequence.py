"""Segmented scans equal plain window functions, with segments small enough
that nearly every carry crosses a segment boundary."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stormlake.operators.sequence import carry_forward, with_previous


def _data(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for key in ["a", "b", "c"]:
        orders = rnd.sample(range(0, 500), rnd.randint(1, 120))
        for o in orders:
            v = rnd.randint(0, 9) if rnd.random() < 0.15 else None
            rows.append((key, o, v))
    return spark.createDataFrame(rows, "k string, o bigint, v int")


def test_carry_forward_matches_window(spark):
    for seed in range(3):
        df = _data(spark, seed)
        for size in (1, 3, 17, 1000):
            got = carry_forward(df, ["k"], "o", "v", "out", F.floor(F.col("o") / F.lit(size)))
            w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
            want = df.withColumn("out", F.last("v", ignorenulls=True).over(w))
            assert sorted(map(tuple, got.select("k", "o", "v", "out").collect()), key=str) == sorted(
                map(tuple, want.collect()), key=str
            )


def test_with_previous_matches_lag(spark):
    for seed in range(3):
        df = _data(spark, seed)
        for size in (1, 5, 1000):
            got = with_previous(df, ["k"], "o", ["v"], F.floor(F.col("o") / F.lit(size)))
            w = Window.partitionBy("k").orderBy("o")
            want = df.select("k", "o", "v", F.lag("o").over(w).alias("prev_o"), F.lag("v").over(w).alias("prev_v"))
            assert sorted(map(tuple, got.select("k", "o", "v", "prev_o", "prev_v").collect()), key=str) == sorted(
                map(tuple, want.collect()), key=str
            )


def test_join_per_key_both_paths(spark):
    from stormlake.operators.joins import join_per_key

    detail = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    per_key = spark.createDataFrame([("a", 10), ("b", 20)], "k string, w int")
    for bound in (0, 100):
        rows = sorted(map(tuple, join_per_key(detail, per_key, ["k"], max_rows=bound).collect()))
        assert rows == [("a", 1, 10), ("a", 2, 10), ("b", 3, 20)]
        plan = join_per_key(detail, per_key, ["k"], max_rows=bound)._jdf.queryExecution().optimizedPlan().toString()
        assert ("broadcast" in plan.lower()) == (bound > 0)
