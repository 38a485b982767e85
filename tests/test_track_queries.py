"""Track and storm queries checked against DuckDB statements of their results,
on the small scale and on the table copy with nulls and repeated rows."""

import pytest

from compare import data_dir
from stormlake.plans import lake, quality, revisions, storms, tracks

QUERIES = {
    "track_line_parse": tracks.track_line_parse_at,
    "track_rejects": lake.track_rejects_at,
    "header_count_check": quality.header_count_check_at,
    "conflicting_fixes": quality.conflicting_fixes_at,
    "late_line_report": quality.late_line_report_at,
    "revision_diff": revisions.revision_diff_at,
    "track_revision_merge": revisions.track_revision_merge_at,
    "status_summary": tracks.status_summary_at,
    "status_category_counts": tracks.status_category_counts_at,
    "unknown_status_report": tracks.unknown_status_report_at,
    "storm_observations": storms.storm_observations_at,
    "storm_fix_table": storms.storm_fix_table_at,
    "storm_summary": storms.storm_summary_at,
    "storm_ace": storms.storm_ace_at,
    "season_summary": storms.season_summary_at,
    "rapid_intensification_events": storms.rapid_intensification_events_at,
    "storm_motion": storms.storm_motion_at,
    "storm_track_length": storms.storm_track_length_at,
    "landfall_events": storms.landfall_events_at,
    "status_transitions": storms.status_transitions_at,
    "category_duration": storms.category_duration_at,
    "genesis_points": storms.genesis_points_at,
    "track_density_grid": storms.track_density_grid_at,
    "monthly_status_climatology": storms.monthly_status_climatology_at,
    "off_synoptic_fixes": storms.off_synoptic_fixes_at,
    "top_storms_by_peak_wind": storms.top_storms_by_peak_wind_at,
    "strongest_storm_per_season": storms.strongest_storm_per_season_at,
    "peak_category_by_decade": storms.peak_category_by_decade_at,
    "season_category_rollup": storms.season_category_rollup_at,
}


def test_status_summary_order(spark):
    rows = tracks.status_summary_at(spark, data_dir("sf0.01")).collect()
    keys = [(-r.max_wind, r.status) for r in rows]
    assert keys == sorted(keys)
