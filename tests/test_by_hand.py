"""Job edge cases, with expected results computed by hand rather than by reference SQL."""

from datetime import timedelta

from formcast.catalog import JOBS
from tests.support import START, match, response, collect_sorted_rows, write_tables


def at_hour(hour):
    return START + timedelta(hours=hour)


def make_fixture(fixture_seq, gameweek, home, away, finished=True):
    teams = {"team_h": home, "team_a": away}
    return {
        "fixture_seq": fixture_seq,
        "event": gameweek,
        "finished": finished,
        **teams,
    }


def test_summary_exactly_72_hours_old_is_not_stale(spark, tmp_path):
    bootstrap = {"elements": [{"id": player_id} for player_id in (1, 2, 3, 4, None)]}
    empty_summary = {"history": []}
    stale_timestamp = at_hour(28) - timedelta(microseconds=1)
    summaries = [
        response(1, 1, empty_summary, hour=28),
        response(2, 2, empty_summary) | {"fetched_at": stale_timestamp},
        response(3, 2, "<html>", hour=90),
        *[response(4, 3, empty_summary, hour=95, status=503)] * 2,
        # The latest fetch sets the reference time, even if it failed and its player is unlisted.
        response(5, 9, None, hour=100, status=None),
    ]
    data_dir = write_tables(
        tmp_path, bootstrap_docs=[response(1, 1, bootstrap)], summary_docs=summaries
    )
    assert collect_sorted_rows(JOBS["crawl_backlog"](spark, data_dir)) == [
        (2, "stale", 2, stale_timestamp),
        (3, "all_failed", 1, None),
        (4, "never_fetched", 0, None),
    ]


def test_prices_use_latest_snapshot_at_or_before_deadline(spark, tmp_path):
    def make_bootstrap(*costs):
        return {"elements": [{"id": 1, "now_cost": cost, "team": 7} for cost in costs]}

    data_dir = write_tables(
        tmp_path,
        match_history=[match(1, seq) for seq in range(5)],
        gameweeks=[
            {"gameweek": n, "deadline_time": at_hour(10 * n)} for n in (1, 2, 3, 4)
        ],
        bootstrap_docs=[
            response(8, 1, make_bootstrap(49), hour=20),
            response(9, 2, make_bootstrap(99, 50), hour=20),
            response(1, 1, make_bootstrap(None), hour=31),
        ],
    )
    assert collect_sorted_rows(JOBS["prices_at_deadline"](spark, data_dir)) == [
        (1, 0, 1, None, None, None),
        (1, 1, 2, at_hour(20), 50, 7),
        (1, 2, 3, at_hour(20), 50, 7),
        (1, 3, 4, at_hour(31), None, 7),
        (1, 4, 5, None, None, None),
    ]


def test_history_gaps_include_partial_double_gameweeks_but_not_blank_gameweeks(
    spark, tmp_path
):
    history = [match(1, 0, 2, team_id=9), match(1, 1, 3), match(1, 2, 7, team_id=1)]
    history += [match(2, 0, 2, team_id=1), match(2, 1, 7)]
    games = [(1, 1, 2), (2, 1, 2), (2, 1, 2), (3, 1, 2), (3, 3, 1), (5, 2, 1)]
    games += [(6, 1, 2, None), (7, 1, 2), (8, 1, 2)]
    fixtures = [
        make_fixture(fixture_seq, *game) for fixture_seq, game in enumerate(games)
    ]
    data_dir = write_tables(tmp_path, match_history=history, fixtures=fixtures)
    assert collect_sorted_rows(JOBS["history_gaps"](spark, data_dir)) == [
        (1, 3, 1, 2, 1),
        (1, 5, 1, 1, 0),
    ]


def test_reschedules_compare_only_first_and_last_valid_snapshots(spark, tmp_path):
    def make_schedule(home, *events):
        return [
            {"id": n, "event": event, "team_h": home, "team_a": 2}
            for n, event in events
        ]

    first = make_schedule(
        1, (1, 4), (2, None), (3, 5), (4, 6), (5, None), (6, 1), (None, 1)
    )
    last = make_schedule(
        3, (1, 4), (1, 9), (2, 8), (3, None), (4, 6), (5, None), (7, 1), (None, 2)
    )
    snapshots = [first, make_schedule(1, (4, 30)), last, "[cut off"]
    responses = [
        response(9 - hour, 1, body, hour) for hour, body in enumerate(snapshots)
    ]
    data_dir = write_tables(tmp_path, fixture_docs=responses)
    assert collect_sorted_rows(JOBS["fixture_reschedules"](spark, data_dir)) == [
        (1, 1, 3, 2, 4, 9, "moved"),
        (1, 2, 3, 2, None, 8, "scheduled"),
        (1, 3, 3, 2, 5, None, "postponed"),
    ]


def test_opponent_strength_is_relative_to_weakest_team_even_in_its_blank_gameweek(
    spark, tmp_path
):
    def make_match(player, gameweek, team, opponent, points, goals=None):
        stats = {"total_points": points, "goals_scored": goals}
        return match(
            player, gameweek - 1, team_id=team, opponent_team=opponent, **stats
        )

    history = [
        make_match(1, 1, 1, 2, 2, 1),
        make_match(2, 1, 1, 2, None, 0),
        make_match(3, 1, 2, 3, 8, 3),
    ]
    history += [
        make_match(4, 1, 4, None, 50),
        make_match(1, 2, 1, 2, 99),
        make_match(3, 2, 2, 1, 99, 9),
    ]
    data_dir = write_tables(tmp_path, match_history=history)
    assert collect_sorted_rows(JOBS["opponent_strength_to_date"](spark, data_dir)) == [
        (1, 2, 0.5, None, None),
        (2, 1, None, None, None),
        (2, 2, 3.0, 2.0, 0.25),
        (3, 1, None, None, None),
    ]


def test_repair_deduplicates_nulls_invalid_values_and_restores_pre_transfer_team(
    spark, tmp_path
):
    home_fields = {"team_id": 5, "opponent_team": 2, "was_home": True}
    history = [
        match(1, 0, 1, minutes=180, goals_scored=1, **home_fields),
        match(1, 1, 1, minutes=180, goals_scored=1, **home_fields),
        match(1, 2, 2, minutes=90, goals_scored=-1, **home_fields),
        match(1, 3, 3, minutes=0, goals_scored=0, **home_fields),
    ]
    # The player's team is ambiguous in gameweek 2 (two candidates), and gameweek 3 is their latest.
    fixtures = [
        make_fixture(0, 1, 1, 2),
        make_fixture(1, 2, 1, 2),
        make_fixture(2, 2, 3, 2),
        make_fixture(3, 3, 1, 2),
    ]
    data_dir = write_tables(tmp_path, match_history=history, fixtures=fixtures)
    repaired_df = JOBS["repair_history"](spark, data_dir)
    assert collect_sorted_rows(
        repaired_df, "match_seq", "team_id", "minutes", "goals_scored"
    ) == [
        (0, 1, None, 1),
        (2, 5, 90, None),
        (3, 5, 0, 0),
    ]
