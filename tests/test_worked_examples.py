"""Storm queries on two short made-up files, with the expected rows worked out by hand."""

from datetime import datetime, timezone

import pytest

from stormlake.operators.storms import storm_observations
from stormlake.plans.revisions import revision_diff
from stormlake.plans.storms import storm_ace, storm_motion

OLDER = """\
AL012001, SAMPLE, 3,
20010801, 0000, , TS, 10.0N, 60.0W, 40, 1000,
20010801, 0600, , HU, 11.0N, 60.0W, 70, 980,
20010801, 1200, , HU, 12.0N, 60.0W, 80, 970,
AL022001, OTHER, 1,
20010901, 0000, , TD, 20.0N, 50.0W, 30, 1005,
"""
# A changed wind, a repeated time, an added fix between the usual hours and a fix without wind.
NEWER = """\
AL012001, SAMPLE, 5,
20010801, 0000, , TS, 10.0N, 60.0W, 40, 1000,
20010801, 0600, , HU, 11.0N, 60.0W, 75, 980,
20010801, 0600, , HU, 11.2N, 60.0W, 99, 900,
20010801, 0900, L, HU, 11.5N, 60.0W, 75, -999,
20010801, 1800, , HU, 11.5N, 59.0W, -99, 975,
"""
DEGREE_KM = 111.195  # one degree of latitude on a sphere of radius 6371 km


@pytest.fixture(scope="module")
def lines(spark):
    files = {"besttrack_al_r20240101.txt": OLDER, "besttrack_al_r20240201.txt": NEWER}
    rows = [(name, n, line) for name, text in files.items() for n, line in enumerate(text.splitlines(), 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def by_time(df, *columns):
    """Rows as (storm, month and hour in UTC, columns), in order."""
    rows = df.selectExpr("storm_id", "unix_seconds(obs_time) AS seconds", *columns).collect()
    return sorted((r[0], datetime.fromtimestamp(r[1], timezone.utc).strftime("%m-%d %H"), *r[2:]) for r in rows)


def test_a_storm_comes_from_its_newest_file(lines):
    assert by_time(storm_observations(lines), "status", "lat_deg", "max_wind_knots", "pressure_mb", "category", "record_id") == [
        ("AL012001", "08-01 00", "TS", 10.0, 40, 1000, "Non_Hurricane", None),
        ("AL012001", "08-01 06", "HU", 11.0, 75, 980, "Cat_1", None),
        ("AL012001", "08-01 09", "HU", 11.5, 75, None, "Cat_1", "L"),
        ("AL022001", "09-01 00", "TD", 20.0, 30, 1005, "Non_Hurricane", None),
    ]


def test_energy_counts_strong_fixes_at_the_usual_hours(lines):
    rows = {r.storm_id: (r.qualifying_fixes, r.ace) for r in storm_ace(storm_observations(lines)).collect()}
    assert rows == {"AL012001": (2, pytest.approx(0.16 + 0.5625)), "AL022001": (0, 0.0)}


def test_motion_between_fixes(lines):
    steps = by_time(storm_motion(storm_observations(lines)), "hours", "distance_km", "speed_kmh", "heading_deg")
    assert [s[:3] for s in steps] == [("AL012001", "08-01 06", 6.0), ("AL012001", "08-01 09", 3.0)]
    assert steps[0][3:] == pytest.approx((DEGREE_KM, DEGREE_KM / 6, 0.0), abs=0.01)
    assert steps[1][3:] == pytest.approx((DEGREE_KM / 2, DEGREE_KM / 6, 0.0), abs=0.01)


def test_difference_between_two_revisions(lines):
    changes = by_time(revision_diff(lines), "change", "old_wind", "new_wind")
    assert changes == [
        ("AL012001", "08-01 06", "changed", 70, 75),
        ("AL012001", "08-01 09", "added", None, 75),
        ("AL012001", "08-01 12", "removed", 80, None),
        ("AL022001", "09-01 00", "removed", 30, None),
    ]
