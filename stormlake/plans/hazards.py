"""Where storm winds have blown, which earlier storms moved like a given one, and which storms met."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.functions import geo
from stormlake.functions import tracks as TF
from stormlake.operators.storms import with_previous_fix
from stormlake.plans.storms import load_fixes
from stormlake.session import checkpoint_root, parallelism

KM_PER_NAUTICAL_MILE = 1.852
# Ages in hours at which storms are compared, and how many they must share.
ANALOG_AGES = range(0, 73, 6)
LEAST_SHARED_AGES = 10
ANALOGS = 5
# Storms of a basin compared with as many others at a time.
STORMS_AT_ONCE = 500


def wind_exposure_grid(fixes: DataFrame) -> DataFrame:
    """Hours that each 1-degree cell lay under 34 and 64 knot winds, from fixes with radii.

    A fix holds until the storm's next one. For each row of cells within reach,
    the longitudes within reach follow from the sphere, so that only cells near
    the storm are made, across the date line and near the poles too; each is
    then tested by its quadrant's radius."""
    located = fixes.where("lat_deg BETWEEN -90 AND 90 AND lon_deg IS NOT NULL")
    held = with_previous_fix(located, ["lat_deg", "lon_deg", "quadrants34", "quadrants64"]).where("prev_obs_time IS NOT NULL")
    fix = held.select(
        "storm_id",
        F.col("prev_lat_deg").alias("lat"),
        F.col("prev_lon_deg").alias("lon"),
        F.col("prev_quadrants34").alias("q34"),
        F.col("prev_quadrants64").alias("q64"),
        TF.hours_between("obs_time", "prev_obs_time").alias("hours"),
        (F.greatest(F.array_max("prev_quadrants34"), F.array_max("prev_quadrants64")) * KM_PER_NAUTICAL_MILE / geo.EARTH_RADIUS_KM).alias("reach"),
    ).where("reach > 0")
    degrees = F.degrees("reach")
    rows = fix.withColumn(
        "cell_lat",
        F.explode(F.sequence(F.greatest(F.floor(F.col("lat") - degrees - 0.5), F.lit(-90)), F.least(F.floor(F.col("lat") + degrees), F.lit(89)))),
    )
    lat, center = F.radians("lat"), F.radians(F.col("cell_lat") + 0.5)
    cosine = (F.cos("reach") - F.sin(lat) * F.sin(center)) / F.greatest(F.cos(lat) * F.cos(center), F.lit(1e-12))
    # A little more than needed; all longitudes where the circle holds the pole.
    width = F.least(F.degrees(F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))) + 0.001, F.lit(180.0))
    west = F.floor(F.col("lon") - width - 0.5)
    cells = rows.where(cosine <= 1.000001).withColumn("_lon", F.explode(F.sequence(west, F.least(F.floor(F.col("lon") + width), west + 359))))
    cells = cells.withColumn("cell_lon", F.pmod(F.col("_lon") + 180, F.lit(360)) - 180)
    east = F.pmod(F.col("cell_lon") + 0.5 - F.col("lon") + 180, F.lit(360.0)) >= 180
    north = F.col("cell_lat") + 0.5 >= F.col("lat")
    quadrant = F.when(north & east, 0).when(east, 1).when(north, 3).otherwise(2)
    distance = geo.great_circle_km("lat", "lon", F.col("cell_lat") + 0.5, F.col("cell_lon") + 0.5)
    exposed = lambda radii: F.coalesce((F.get(radii, quadrant) > 0) & (distance <= F.get(radii, quadrant) * KM_PER_NAUTICAL_MILE), F.lit(False))
    return (
        cells.select("cell_lat", "cell_lon", "storm_id", "hours", exposed("q34").alias("_34"), exposed("q64").alias("_64"))
        .where("_34 OR _64")
        .groupBy(F.col("cell_lat").cast("int").alias("cell_lat"), F.col("cell_lon").cast("int").alias("cell_lon"))
        .agg(
            F.sum(F.when(F.col("_34"), F.col("hours")).otherwise(0.0)).alias("hours_34"),
            F.sum(F.when(F.col("_64"), F.col("hours")).otherwise(0.0)).alias("hours_64"),
            F.count_distinct(F.when(F.col("_34"), F.col("storm_id"))).alias("storm_count"),
        )
        .where("storm_count > 0")
    )


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of two blocks of storms, the closest earlier ones in the second for each in the first."""
    import numpy as np

    def table(block) -> tuple:
        ids, first, track = (np.array([s[k] for s in block]) for k in ("storm_id", "first", "track"))
        points = np.radians(track.astype(np.float64).reshape(len(block), -1, 2))
        return ids, first, points[:, :, 0], points[:, :, 1]

    for batch in batches:
        for own, others in zip(batch["own"].to_pylist(), batch["others"].to_pylist(), strict=True):
            (ids, first, lat, lon), (other_ids, other_first, other_lat, other_lon) = table(own), table(others)
            rows = []
            for i in range(len(ids)):
                a = np.sin((other_lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(other_lat) * np.sin((other_lon - lon[i]) / 2) ** 2
                apart = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
                shared = (~np.isnan(apart)).sum(axis=1)
                fits = np.flatnonzero((shared >= LEAST_SHARED_AGES) & (other_first < first[i]))
                mean = np.nansum(apart[fits], axis=1) / shared[fits]
                rows += [(ids[i], other_ids[fits[k]], int(shared[fits[k]]), float(mean[k])) for k in np.lexsort((other_ids[fits], mean.round(6)))[:ANALOGS]]
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.float64()))], names=["storm_id", "analog_id", "shared_ages", "separation_km"])


def storm_analogs(fixes: DataFrame) -> DataFrame:
    """For each storm the five earlier ones of its basin that were nearest to it at equal ages of up to three days.

    Storms are reduced to their positions at 13 ages and packed into blocks.
    Distances that differ by less than a millimetre are ties, which go to the
    smaller id. Every two blocks of a basin meet in a row of their own, so the work spreads
    however many storms a basin has, and only the closest leave a task."""
    located = fixes.where("lat_deg IS NOT NULL AND lon_deg IS NOT NULL").select("storm_id", "obs_time", "lat_deg", "lon_deg")
    started = located.groupBy("storm_id").agg(F.min("obs_time").alias("first"))
    age = (F.unix_micros("obs_time") - F.unix_micros("first")) / 3_600_000_000
    at = lambda hours, column: F.coalesce(F.max(F.when(F.col("age") == hours, F.col(column))), F.lit(float("nan")))
    tracks = (
        located.join(started, "storm_id").withColumn("age", age).where(F.col("age").isin(list(ANALOG_AGES)))
        .groupBy("storm_id", F.unix_micros("first").alias("first"))
        .agg(F.array(*(at(h, c) for h in ANALOG_AGES for c in ("lat_deg", "lon_deg"))).alias("track"))
        .withColumn("basin", TF.storm_basin("storm_id"))
        .checkpoint()
    )
    sizes = tracks.groupBy("basin").agg(F.ceil(F.count(F.lit(1)) / STORMS_AT_ONCE).alias("blocks"))
    packed = (
        tracks.join(sizes, "basin").groupBy("basin", F.pmod(F.xxhash64("storm_id"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("storm_id", "first", "track")).alias("own"))
    )
    pairs = packed.select("basin", "own").join(packed.select("basin", F.col("own").alias("others")), "basin").select("own", "others")
    found = pairs.repartition(parallelism(fixes.sparkSession)).mapInArrow(_closest, "storm_id string, analog_id string, shared_ages int, separation_km double")
    place = F.row_number().over(Window.partitionBy("storm_id").orderBy(F.round("separation_km", 6), "analog_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= ANALOGS).select("storm_id", "rank", "analog_id", "shared_ages", "separation_km")


def storm_encounters(fixes: DataFrame, limit_km: float = 1400.0) -> DataFrame:
    """Pairs of storms of one basin that were at most ``limit_km`` apart at some time.

    Fixes of one time meet only in cubes of space that are as wide as twice
    the limit, so storms far apart are never paired, and neither the date line
    nor the poles are special. Distances within a metre of the least one count
    as equal; the earliest of them is the closest time."""
    checkpoint_root(fixes.sparkSession)
    reach = 2 * math.sin(min(limit_km / geo.EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 + 1e-9
    lat, lon = F.radians("lat_deg"), F.radians("lon_deg")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = lambda c: F.floor(c / F.lit(2 * reach))
    located = fixes.where("lat_deg BETWEEN -90 AND 90 AND lon_deg IS NOT NULL").select(
        F.substring("storm_id", 1, 2).alias("basin"), "obs_time", F.struct("storm_id", "lat_deg", "lon_deg").alias("fix"), *(c.alias(n) for n, c in place.items())
    )
    home = located.select("basin", "obs_time", F.col("fix").alias("a"), *(cube(F.col(n)).alias(n) for n in place))
    around = located.withColumnRenamed("fix", "b")
    for n in place:
        around = around.withColumn(n, F.explode(F.sequence(cube(F.col(n) - reach), cube(F.col(n) + reach))))
    pairs = home.join(around, ["basin", "obs_time", *place]).where("a.storm_id < b.storm_id")
    apart = geo.great_circle_km("a.lat_deg", "a.lon_deg", "b.lat_deg", "b.lon_deg")
    pair = ["storm_a", "storm_b"]
    met = pairs.select(F.col("a.storm_id").alias("storm_a"), F.col("b.storm_id").alias("storm_b"), "obs_time", apart.alias("km")).where(F.col("km") <= limit_km).checkpoint()
    totals = met.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("meetings"), F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"), F.min("km").alias("closest_km")
    )
    closest = met.join(totals.select(*pair, "closest_km"), pair).where("km <= closest_km + 0.001").groupBy(*pair).agg(F.min("obs_time").alias("closest_time"))
    return totals.join(closest, pair)


def wind_exposure_grid_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind_exposure_grid(load_fixes(spark, data_dir, with_radii=True))


def storm_analogs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return storm_analogs(load_fixes(spark, data_dir))


def storm_encounters_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return storm_encounters(load_fixes(spark, data_dir))
