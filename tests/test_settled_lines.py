"""Lines delivered with several values: the one that landed first counts."""

from datetime import datetime

import pytest

from stormlake.operators.storms import storm_observations
from stormlake.plans.quality import header_count_check
from stormlake.sources.tracks import settle_lines

FILE = "besttrack_al_r20240101.txt"
HEADER = "AL011990, MADEUP, 2,"


def fix(wind, time="0000"):
    return f"19900901, {time}, , TS, 20.0N, 60.0W, {wind}, 1000,"


def lines(spark, *rows):
    """Rows of line_no, day of landing and value."""
    return spark.createDataFrame([(FILE, n, datetime(2024, 5, day), value) for n, day, value in rows], "source_file string, line_no long, landed_at timestamp, value string")


@pytest.mark.parametrize(
    ("first", "second", "wind"),
    [
        ((1, fix(60)), (2, fix(40)), 60),
        ((1, ""), (2, fix(40)), None),
        ((1, fix("N/A")), (2, fix(40)), None),
        ((1, HEADER), (2, fix(40)), None),
        ((1, fix(60)), (1, fix(40)), 40),
        ((1, fix(60)), (2, fix(60)), 60),
    ],
)
def test_first_value_counts(spark, first, second, wind):
    for rows in ((first, second), (second, first)):
        given = lines(spark, (1, 1, HEADER), *((2, *row) for row in rows), (3, 1, fix(50, "0600")))
        got = {r.obs_time.hour: r.max_wind_knots for r in storm_observations(settle_lines(given)).selectExpr("to_utc_timestamp(obs_time, current_timezone()) AS obs_time", "max_wind_knots").collect()}
        assert got == ({0: wind} if wind else {}) | {6: 50}


def test_a_line_that_was_empty_at_first_is_not_counted(spark):
    given = lines(spark, (1, 1, HEADER), (2, 1, ""), (2, 2, fix(40)), (3, 1, fix(50, "0600")))
    assert [(r.declared, r.actual) for r in header_count_check(settle_lines(given)).collect()] == [(2, 1)]
