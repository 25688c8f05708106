"""Check that incremental merges produce the expected table and are idempotent."""

import pytest
from formcast.plans import upkeep
from formcast.schemas import MATCH_KEY, MATCH_VALUE_COLUMNS, PLAYER_DETAIL_COLUMNS
from formcast.sources.csv_files import csv_path, write_csv
from formcast.sources.tables import HISTORY_TABLE, read_history
from tests.support import (
    append_rows,
    make_df,
    match,
    response,
    collect_sorted_rows,
    update,
    write_tables,
)


def test_merging_newer_crawl_inserts_and_deletes_history_rows(spark, tmp_path):
    player_details = {"player_name": "Ada", "position": 3, "team_id": 4}
    history = [match(1, 0, **player_details), match(2, 0), match(2, 1), match(3, 0)]
    data_dir = write_tables(tmp_path / "data", match_history=history)
    output_dir = tmp_path / "output"
    upkeep.merge_crawl_into_history(spark, data_dir, output_dir)
    extended_summary = {"history": [{"round": 1}, {"round": 5}]}
    empty_summary = {"history": []}
    append_rows(
        data_dir,
        "summary_docs",
        [response(1, 1, extended_summary), response(2, 2, empty_summary)],
    )
    upkeep.merge_crawl_into_history(spark, data_dir, output_dir)
    merged_df = upkeep.stored_history(spark, output_dir).read()
    assert collect_sorted_rows(
        merged_df, *MATCH_KEY, "gameweek", *PLAYER_DETAIL_COLUMNS
    ) == [
        (1, 0, 1, "Ada", 3, 4),
        (1, 1, 5, "Ada", 3, 4),
        (3, 0, 1, None, None, None),
    ]


def test_rolling_form_preserves_corrections_across_incremental_feeds(spark, tmp_path):
    history = [match(1, seq, total_points=1) for seq in range(3)]
    feeds = [
        [update(1, 1, 0, hour=5, total_points=10)],
        [
            update(2, 1, 2, hour=6, total_points=4),
            update(3, 1, 0, hour=4, total_points=77),
        ],
    ]
    for feed_index, feed in enumerate(feeds):
        data_dir = write_tables(
            tmp_path / str(feed_index), match_history=history, match_feed=feed
        )
        changed_df = upkeep.refresh_rolling_form(spark, data_dir, tmp_path / "output")
    form_df = upkeep.stored_form(spark, tmp_path / "output").read()
    assert collect_sorted_rows(form_df, "match_seq", "form_last3") == [
        (0, 10),
        (1, 5.5),
        (2, 5),
    ]
    assert collect_sorted_rows(changed_df, "match_seq", "target_next_points") == [
        (1, 4),
        (2, None),
    ]


def test_reads_and_merges_use_most_recently_written_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_history=[match(1, 0)], match_feed=[update(1, 2, 0)]
    )

    def run_and_get_player_ids(step):
        step()
        return [
            player_id
            for (player_id,) in collect_sorted_rows(
                read_history(spark, data_dir), "player_id"
            )
        ]

    def merge():
        upkeep.merge_feed_into_history(spark, data_dir, data_dir)

    def reload():
        write_csv(
            make_df(spark, HISTORY_TABLE, [match(3, 0)]),
            csv_path(data_dir, HISTORY_TABLE),
        )

    assert [run_and_get_player_ids(step) for step in (merge, reload, merge)] == [
        [1, 2],
        [3],
        [2, 3],
    ]


def test_initial_merge_writes_history_once(spark, tmp_path, monkeypatch):
    history = [match(player_id, 0) for player_id in range(500)]
    checkpoint_row_counts = []
    data_dir = write_tables(
        tmp_path, match_history=history, match_feed=[update(1, 2, 1)]
    )
    original_checkpoint = upkeep.checkpoint

    def spy_checkpoint(df):
        checkpoint_row_counts.append(df.count())
        return original_checkpoint(df)

    monkeypatch.setattr(upkeep, "checkpoint", spy_checkpoint)
    upkeep.merge_feed_into_history(spark, data_dir, data_dir)
    assert (
        max(checkpoint_row_counts) == 1
        and len(list((tmp_path / HISTORY_TABLE).iterdir())) == 1
    )
    assert read_history(spark, data_dir).count() == 501
