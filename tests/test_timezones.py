"""Calendar fields are UTC whatever the session time zone."""

from compare import data_dir
from stormlake.plans import rasters as PR
from stormlake.plans import storms as PS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = data_dir("sf0.01")
    queries = [PS.storm_ace_at, PS.monthly_status_climatology_at, PS.storm_summary_at, PR.raster_band_hour_stats_at]
    utc = [_rows(q(spark, folder)) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "America/Havana")
    try:
        other = [_rows(q(spark, folder)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
