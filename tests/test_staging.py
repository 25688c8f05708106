"""Check that parsed responses are staged in small Parquet files and cleaned up after use."""

from pathlib import Path
from urllib.parse import urlparse

from formcast.sources.responses import SUMMARY_LOG, screened
from formcast.sources.stored import VersionedTable
from formcast.streaming.responses import stream_summary_ingest
from tests.support import get_executed_plan, response, collect_sorted_rows, write_tables


def test_validated_responses_are_staged_in_small_files_and_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("formcast.sources.workspace._STAGED_FILE_ROWS", 2)
    summaries = [response(n, n, {"history": [{"round": n}]}) for n in range(20)]
    data_dir = write_tables(
        tmp_path, summary_docs=[*summaries, response(20, 1, None, status=503)]
    )
    with screened(spark, data_dir, SUMMARY_LOG, str(tmp_path / "out")) as valid_df:
        staged_files = [Path(urlparse(uri).path) for uri in valid_df.inputFiles()]
        assert len(staged_files) >= 11 and "InMemoryTableScan" not in get_executed_plan(
            valid_df
        )
        gameweeks_df = valid_df.selectExpr(
            "player_id", "document.history[0].round AS gameweek"
        )
        assert collect_sorted_rows(gameweeks_df) == [(n, n) for n in range(20)]
    assert not any(file.exists() for file in staged_files)


def test_summary_micro_batch_is_staged_and_cleaned_up(spark, tmp_path, monkeypatch):
    original_upsert = VersionedTable.upsert
    staged_files = []

    def spy_upsert(table, df, *args, **kwargs):
        if "verdict" in df.columns:
            staged_files.extend(Path(urlparse(uri).path) for uri in df.inputFiles())
        original_upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "upsert", spy_upsert)
    summaries = [
        response(1, 7, {"history": [{"round": 3}]}),
        response(2, 7, None, status=503),
    ]
    matches_df = stream_summary_ingest(
        spark, write_tables(tmp_path, summary_docs=summaries)
    )
    assert staged_files and not any(file.exists() for file in staged_files)
    assert collect_sorted_rows(matches_df, "player_id", "match_seq", "gameweek") == [
        (7, 0, 3)
    ]
