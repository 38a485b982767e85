"""Storm queries with tiny scan segments, so that header and previous-fix
carries cross segment boundaries everywhere, still match SQL."""

import pytest

from compare import assert_same, data_dir
from stormlake.operators import storms as ST
from stormlake.plans import duckdb as D
from stormlake.plans import quality, storms


@pytest.fixture()
def tiny_segments(monkeypatch):
    monkeypatch.setattr(ST, "LINE_SEGMENT", 7)
    monkeypatch.setattr(ST, "TIME_SEGMENT", 6 * 3600)


@pytest.mark.parametrize(
    "name,fn",
    [
        ("storm_observations", storms.storm_observations_at),
        ("storm_motion", storms.storm_motion_at),
        ("landfall_events", storms.landfall_events_at),
        ("category_duration", storms.category_duration_at),
        ("status_transitions", storms.status_transitions_at),
        ("header_count_check", quality.header_count_check_at),
    ],
)
def test_tiny_segments(spark, tiny_segments, name, fn):
    folder = data_dir("odd")
    assert_same(fn(spark, folder), D.statement(name), folder)
