"""Property and plan checks: parsing never throws, categories are monotone,
results do not depend on partitioning, the raster path does not shuffle."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir
from stormlake import schemas as S
from stormlake.operators import tracks as T
from stormlake.plans import rasters as PR
from stormlake.plans import tracks as PT
from stormlake.sources import tables

FIELD = st.one_of(
    st.text(alphabet=" \t\r0123456789.-+eENSWabc", max_size=8),
    st.integers(-10**12, 10**12).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(str),
)
LINE = st.lists(FIELD, min_size=0, max_size=12).map(", ".join)
RECORD = st.tuples(st.integers(10_000_000, 99_999_999).map(str), LINE).map(lambda t: t[0] + ", " + t[1])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(LINE, RECORD), min_size=1, max_size=40))
def test_random_lines_never_fail(spark, values):
    # Made-up lines: arbitrary field text, with and without a date prefix.
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = T.track_observations(df).collect()
    for r in rows:
        assert r.max_wind_knots > S.WIND_SENTINEL and r.status != ""
    T.rejects(df.select(F.lit("f").alias("source_file"), F.lit(1).cast("long").alias("line_no"), "value")).collect()


def test_category_never_falls_as_wind_rises(spark):
    df = spark.range(-200, 400).select(F.col("id").cast("int").alias("w"))
    rows = df.select("w", T.wind_category("w").alias("c")).orderBy("w").collect()
    ranks = [S.CATEGORY_ORDER.index(r.c) for r in rows]
    assert ranks == sorted(ranks)


def test_results_independent_of_partitioning(spark):
    lines = tables.track_lines(spark, data_dir("sf0.01"), "value")
    a = sorted(map(tuple, PT.status_category_counts(T.track_observations(lines.repartition(1))).collect()))
    b = sorted(map(tuple, PT.status_category_counts(T.track_observations(lines.repartition(7))).collect()))
    assert a == b


def test_raster_decode_has_no_exchange_and_track_path_no_python(spark):
    files = tables.raster_files(spark, data_dir("sf0.001"))
    plan = PR.decode_results(files)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "MapInArrow" in plan
    obs = T.track_observations(tables.track_lines(spark, data_dir("sf0.001"), "value"))
    plan = obs._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
