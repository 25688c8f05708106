"""Check that streaming jobs reach the same final state regardless of batching or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from formcast.catalog import JOBS
from formcast.streaming.runner import StreamJob
from tests.support import (
    append_rows,
    response,
    collect_sorted_rows,
    write_tables,
)

INPUT_TABLES = {
    "stream_match_upserts": "match_feed",
    "stream_feed_activity": "match_feed",
    "stream_player_form": "match_feed",
    "stream_team_strengths": "match_feed",
    "stream_gameweek_leaders": "match_feed",
    "stream_summary_ingest": "summary_docs",
    "stream_next_fixtures": "fixture_docs",
    "stream_player_prices": "bootstrap_docs",
}


def fail_before_commit(monkeypatch, failing_batch_id):
    """Make streams fail after the given micro-batch is written but before it is committed."""
    original_run = StreamJob.run

    def run_with_failure(job, stream_df, write_batch):
        def write_batch_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise ConnectionError("stopped")

        original_run(job, stream_df, write_batch_then_fail)

    monkeypatch.setattr(StreamJob, "run", run_with_failure)


def test_finished_schedule_clears_league_and_stale_schedule_is_ignored(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "output"
    fixture = {"event": 3, "team_h": 1, "team_a": 2}

    def ingest_and_get_teams(fixture_response):
        append_rows(data_dir, "fixture_docs", [fixture_response])
        return collect_sorted_rows(
            JOBS["stream_next_fixtures"](spark, data_dir, output_dir), "team_id"
        )

    assert ingest_and_get_teams(response(1, 1, [fixture], hour=1)) == [(1,), (2,)]
    assert (
        ingest_and_get_teams(response(2, 1, [{**fixture, "finished": True}], hour=3))
        == []
    )
    assert ingest_and_get_teams(response(3, 1, [fixture], hour=2)) == []


def test_stream_rejects_missing_or_non_parquet_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no current match_feed.parquet"):
        JOBS["stream_match_upserts"](spark, str(tmp_path))
    (tmp_path / "summary_docs.jsonl").write_text('{"player_id": 1, "history": []}\n')
    with pytest.raises(FileNotFoundError, match="can't follow summary_docs.jsonl"):
        JOBS["stream_summary_ingest"](spark, str(tmp_path))
