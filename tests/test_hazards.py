"""Wind exposure and storm analogs against brute force."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_same, data_dir
from stormlake.plans.duckdb import statement
from stormlake.plans.hazards import storm_analogs, storm_encounters, storm_encounters_at, wind_exposure_grid
from stormlake.plans.storms import storm_observations_at

START = datetime(2020, 8, 1, tzinfo=timezone.utc)


def distance(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_exposure_at_the_date_line_and_near_the_poles(spark):
    # Made-up fixes: latitude, longitude, radii of 34 and 64 knot winds.
    tracks = {
        "WP012020": [(20.5, 179.9, [120, 60, None, 90], [30, 0, None, 40]), (21.0, -179.8, [200, 10, 50, 60], None), (22.0, -179.0, [50] * 4, None)],
        "AL022020": [(89.0, 12.3, [150, 150, 90, 300], [20] * 4), (89.9, 100.0, [30] * 4, None), (-89.6, 5.0, [100] * 4, None), (-80.0, 5.0, None, None)],
        "AL032020": [(10.5, -60.5, [0] * 4, [0] * 4), (10.5, -60.5, [1] * 4, None), (10.5, -60.5, None, None)],
    }
    rows = [(s, START + timedelta(hours=6 * i), *fix) for s, fixes in tracks.items() for i, fix in enumerate(fixes)]
    fixes = spark.createDataFrame(rows, "storm_id string, obs_time timestamp, lat_deg double, lon_deg double, quadrants34 array<int>, quadrants64 array<int>")
    expected = defaultdict(lambda: [0.0, 0.0, set()])
    for storm, given in tracks.items():
        for lat, lon, q34, q64 in given[:-1]:
            for i in range(-90, 90):
                for j in range(-180, 180):
                    north, east = i + 0.5 >= lat, (j + 0.5 - lon + 180) % 360 >= 180
                    quadrant = (0 if east else 3) if north else (1 if east else 2)
                    for kind, radii in enumerate((q34, q64)):
                        radius = radii and radii[quadrant]
                        if radius and distance(lat, lon, i + 0.5, j + 0.5) <= radius * 1.852:
                            expected[i, j][kind] += 6.0
                            if not kind:
                                expected[i, j][2].add(storm)
    got = {(r.cell_lat, r.cell_lon): (r.hours_34, r.hours_64, r.storm_count) for r in wind_exposure_grid(fixes).collect()}
    assert got == {cell: (a, b, len(storms)) for cell, (a, b, storms) in expected.items() if storms}
    assert len(got) > 500


@pytest.mark.parametrize("at_once", [7, 500])
def test_analogs(spark, monkeypatch, at_once):
    monkeypatch.setattr("stormlake.plans.hazards.STORMS_AT_ONCE", at_once)
    fixes = storm_observations_at(spark, data_dir("sf0.001")).select("storm_id", "obs_time", "lat_deg", "lon_deg").where("lat_deg IS NOT NULL AND lon_deg IS NOT NULL")
    rows = [tuple(r) for r in fixes.collect()]
    r = random.Random(3)
    # Made-up storms, some of them on equal tracks.
    for n in range(30):
        shift = r.choice([0, 0, 1.5])
        rows += [(f"ZZ{n:02}2020", datetime(2020, 1, 1 + n // 2) + timedelta(hours=6 * i), 10 + i / 2 + shift, 179.0 + i if 179 + i < 180 else i - 181.0) for i in range(13) if r.random() < 0.9 or i == 0]
    tracks = defaultdict(dict)
    for storm, time, lat, lon in sorted(rows):
        tracks[storm][time] = lat, lon
    aged = {s: (min(t), {h: t[min(t) + timedelta(hours=h)] for h in range(0, 73, 6) if min(t) + timedelta(hours=h) in t}) for s, t in tracks.items()}
    expected = {}
    for storm, (first, track) in aged.items():
        near = []
        for other, (begun, way) in aged.items():
            shared = track.keys() & way.keys()
            if other[:2] == storm[:2] and begun < first and len(shared) >= 10:
                near.append((round(sum(distance(*track[h], *way[h]) for h in sorted(shared)) / len(shared), 6), other, len(shared)))
        for rank, (apart, other, shared) in enumerate(sorted(near)[:5], 1):
            expected[storm, rank] = other, shared, apart
    given = spark.createDataFrame(rows, "storm_id string, obs_time timestamp, lat_deg double, lon_deg double")
    got = {(r.storm_id, r["rank"]): (r.analog_id, r.shared_ages, round(r.separation_km, 6)) for r in storm_analogs(given).collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    assert [(k, got[k], expected[k]) for k in got if got[k][1:] != pytest.approx(expected[k][1:])] == []
    assert sum(got[k][0] != expected[k][0] for k in got) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encounters(spark, folder):
    assert_same(storm_encounters_at(spark, data_dir(folder)), statement("storm_encounters"), data_dir(folder))


def test_encounters_across_the_date_line_and_the_pole(spark):
    # Made-up storms that stand still: those of a pair are near each other only on a sphere.
    places = {"WP012020": (10.0, 179.5), "WP022020": (10.0, -179.5), "WP032020": (89.0, 0.0), "WP042020": (88.0, 180.0), "EP012020": (10.0, 180.0), "WP052020": (-10.0, 170.0)}
    rows = [(s, START + timedelta(hours=6 * i), *p) for s, p in places.items() for i in range(3)]
    fixes = spark.createDataFrame(rows, "storm_id string, obs_time timestamp, lat_deg double, lon_deg double")
    for limit in (400.0, 3000.0, 30000.0):
        ids = sorted(places)
        expected = {(a, b): distance(*places[a], *places[b]) for a in ids for b in ids if a < b and a[:2] == b[:2]}
        expected = {pair: km for pair, km in expected.items() if km <= limit}
        got = {(r.storm_a, r.storm_b): r for r in storm_encounters(fixes, limit).collect()}
        assert got.keys() == expected.keys() and len(got) >= 2
        for pair, r in got.items():
            assert r.closest_km == pytest.approx(expected[pair]) and r.meetings == 3 and r.closest_time == r.first_time
