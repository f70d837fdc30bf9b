"""Jobs whose work folder is given as a URI."""

from __future__ import annotations

import pytest

from listingscope.plans import streams, streams_sql
from listingscope.session import exists, make_dir
from listingscope.streaming.replay import mounted_path

from .conftest import assert_same


@pytest.fixture
def work_uri(monkeypatch, tmp_path):
    monkeypatch.setattr(streams, "run_dir", lambda spark, name: make_dir(spark, f"{tmp_path.as_uri()}/{name}"))
    monkeypatch.setattr(streams, "_REPLAYS", {})


@pytest.mark.parametrize("query, sql", [
    (streams.per_file_market_report, streams_sql.PER_FILE_MARKET_REPORT_SQL),
    (streams.cumulative_report_rescan, streams_sql.CUMULATIVE_REPORT_RESCAN_SQL),
    (streams.cumulative_report_history, streams_sql.CUMULATIVE_REPORT_HISTORY_SQL),
])
def test_streams_run_in_a_folder_given_as_uri(spark, small, work_uri, query, sql):
    assert_same(query(spark, small), small, sql)


def test_folders_are_made_and_found_by_uri(spark, tmp_path):
    folder = f"{tmp_path.as_uri()}/a/b"
    assert not exists(spark, folder)
    assert exists(spark, make_dir(spark, folder))
    assert (tmp_path / "a" / "b").is_dir()


def test_replay_needs_a_mounted_folder():
    assert mounted_path("/data/in put") == "/data/in put"
    assert mounted_path("file:///data/in%20put") == "/data/in put"
    with pytest.raises(ValueError, match="mounted"):
        mounted_path("hdfs://host/data")
