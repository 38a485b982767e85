"""Jobs that use their input more than once read it once."""

import pytest

from compare import data_dir
from stormlake.plans import quality, rasters, storms


@pytest.mark.parametrize(
    "query",
    [storms.storm_observations_at, quality.conflicting_fixes_at, quality.late_line_report_at, rasters.raster_duplicate_content_at, rasters.raster_band_anomaly_at],
)
def test_result_comes_from_checkpointed_rows(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan
    assert "MapInArrow" not in plan
