"""The command line runs the refresh, the summary and a named query."""

import os

import pytest

from compare import data_dir
from stormlake.__main__ import _queries, main


def test_cli_refresh_summary_and_query(spark, scratch, capsys):
    lake = os.path.join(scratch, "lake")
    main(["refresh", data_dir("sf0.001"), lake])
    assert "raster_features" in capsys.readouterr().out
    main(["summary", lake])
    assert "record_count" in capsys.readouterr().out
    main(["query", "storm_summary", data_dir("sf0.001"), "--rows", "3"])
    assert "storm_id" in capsys.readouterr().out


def test_cli_knows_every_query():
    names = _queries()
    assert {"status_summary", "raster_features", "live_storm_state", "lenient_int"} <= set(names)
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "x"])
