"""Streaming jobs that maintain tables from the live feed of match updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.clock import hour_start, whole_seconds_between
from formcast.operators.form import FORM_MEASURES, get_latest_form
from formcast.operators.keyed import prefilter_by_keys, top_n_per_group
from formcast.operators.picks import TOP_PLAYERS, with_league
from formcast.operators.strength import (
    STRENGTHS,
    TEAM_TOTALS,
    TeamStrengths,
    compute_team_totals,
)
from formcast.schemas import MATCH_KEY, MATCH_VALUE_COLUMNS, UPDATE_ORDER
from formcast.sources.tables import read_tables
from formcast.sources.workspace import checkpoint
from formcast.streaming.matches import FEED_TABLE, LatestMatchTable
from formcast.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream

# Updates with an arrival delay above this threshold count as late.
LATE_SECONDS = 600


def stream_match_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest state of each match, handling duplicate and out-of-order updates.

    All values, including nulls, come from the latest update by event time. ``n_updates`` counts
    the distinct updates for each match.
    """
    job = StreamJob(spark, "match_upserts", data_dir, output_dir, pace)
    value_columns = ("team_id", *MATCH_VALUE_COLUMNS)
    matches = (
        deduplicate_stream(job.read(FEED_TABLE), "update_id")
        .groupBy(*MATCH_KEY)
        .agg(
            F.max(F.struct(*UPDATE_ORDER, *value_columns)).alias("last"),
            F.count("*").alias("n_updates"),
        )
        .select(*MATCH_KEY, "last.*", "n_updates")
        .select(*MATCH_KEY, "update_id", "updated_at", "n_updates", *value_columns)
    )
    return job.keep(matches, "matches", *MATCH_KEY)


def stream_feed_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate feed volume and latency by hour, to show when results are complete enough to use.

    Updates are grouped by event time. ``n_late`` counts those that took over ten minutes to
    arrive, and ``n_incomplete`` counts those with null points or minutes.
    """
    job = StreamJob(spark, "feed_activity", data_dir, output_dir, pace)
    updates = job.read(FEED_TABLE).select(
        "update_id",
        hour_start(F.col("updated_at")).alias("hour_start"),
        whole_seconds_between(F.col("updated_at"), F.col("received_at")).alias("delay"),
        (F.isnull("total_points") | F.isnull("minutes")).alias("is_incomplete"),
    )
    hourly_stats = (
        deduplicate_stream(updates, "update_id")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(F.col("delay") > LATE_SECONDS).alias("n_late"),
            F.count_if("is_incomplete").alias("n_incomplete"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
    return job.keep(hourly_stats, "hours", "hour_start")


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each player's latest form and baseline. Each batch upserts only affected players.

    The result has one row per player in the feed, based only on the feed's latest match states.
    """
    job = StreamJob(spark, "player_form", data_dir, output_dir, pace)
    matches = LatestMatchTable(job, ["gameweek", *FORM_MEASURES])
    form = job.table(
        "form",
        """player_id BIGINT, n_matches BIGINT, gameweek INT, form_last3 DOUBLE, form_last5 DOUBLE,
        minutes_last5 DOUBLE, starts_last5 BIGINT, expected_points DOUBLE""",
        "player_id",
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        player_matches = checkpoint(
            matches.of_players(matches.apply(updates, batch_id))
        )
        match_counts = player_matches.groupBy("player_id").agg(
            F.count("*").alias("n_matches")
        )
        form.upsert(
            get_latest_form(player_matches).join(match_counts, "player_id"), batch_id
        )

    job.run(job.read(FEED_TABLE), process_batch)
    return form.read()


def stream_team_strengths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain team strengths from the feed, retracting old values when a correction arrives.

    The output columns match ``team_strengths``. Each batch updates the per-team totals
    incrementally, so unchanged matches are not aggregated again.
    """
    job = StreamJob(spark, "team_strengths", data_dir, output_dir, pace)
    matches = LatestMatchTable(
        job, ["team_id", "opponent_team", "goals_scored", "total_points"]
    )
    column_defs = [
        *[f"{n} BIGINT" for n in TEAM_TOTALS],
        *[f"{n} DOUBLE" for n in STRENGTHS],
    ]
    strengths = job.table(
        "strengths", ", ".join(["team_id BIGINT", *column_defs]), "team_id"
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        previous = strengths.read(before=batch_id).selectExpr(
            "team_id", "1 AS sign", *TEAM_TOTALS
        )
        totals = (
            compute_team_totals(matches.apply(updates, batch_id), "sign")
            .unionByName(previous)
            .groupBy("team_id")
            .agg(
                *[
                    F.expr(f"coalesce(sum(sign * {name}), 0) AS {name}")
                    for name in TEAM_TOTALS
                ]
            )
            .filter("n_rows_for + n_rows_against > 0")
        )
        # A new worst defence changes every team's index, so the whole table is replaced.
        strengths.replace(TeamStrengths(checkpoint(totals)).table, batch_id)

    job.run(job.read(FEED_TABLE), process_batch)
    return strengths.read().select("team_id", *STRENGTHS)


def stream_gameweek_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    count: int = TOP_PLAYERS,
) -> DataFrame:
    """Maintain a leaderboard of the top ``count`` players by points for each league and gameweek.

    Each affected leaderboard is recomputed from all its matches, since a correction can move a
    player back into the top ranks. Players are mapped to leagues by their team at job startup,
    and those without a league are excluded.
    """
    job = StreamJob(spark, "gameweek_leaders", data_dir, output_dir, pace)
    group_keys = ["league_id", "gameweek"]
    matches = LatestMatchTable(job, ["gameweek", "total_points"])
    leaders = job.table(
        "leaders",
        """league_id BIGINT, gameweek INT, place INT,
        player_id BIGINT, gameweek_points BIGINT, n_matches BIGINT""",
        *group_keys,
    )
    players, teams = read_tables(spark, data_dir, "players", "teams")
    player_teams = players.selectExpr("id AS player_id", "team AS team_id")
    player_leagues = checkpoint(with_league(player_teams, teams).drop("team_id"))

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        changed_keys = (
            matches.apply(updates, batch_id).select("player_id", "gameweek").distinct()
        )
        affected_groups = checkpoint(
            changed_keys.join(player_leagues, "player_id").select(group_keys).distinct()
        )
        candidates = prefilter_by_keys(
            player_leagues, affected_groups.select("league_id").distinct()
        )
        gameweek_totals = (
            prefilter_by_keys(
                matches.table.read(near=candidates),
                affected_groups.select("gameweek").distinct(),
            )
            .groupBy("player_id", "gameweek")
            .agg(
                F.coalesce(F.sum("total_points"), F.lit(0)).alias("gameweek_points"),
                F.count("*").alias("n_matches"),
            )
        )
        scores = prefilter_by_keys(
            gameweek_totals.join(player_leagues, "player_id"), affected_groups
        )
        top_players = top_n_per_group(
            scores, group_keys, [F.desc("gameweek_points"), "player_id"], count, "place"
        )
        leaders.upsert(top_players, batch_id, clear=affected_groups)

    job.run(job.read(FEED_TABLE), process_batch)
    return leaders.read()
